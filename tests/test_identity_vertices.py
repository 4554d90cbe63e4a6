"""Identity vertices are the same whichever record key the input allows."""

from __future__ import annotations

from adtrail.operators import identity
from adtrail.operators.identity import identity_vertices, with_record_key
from adtrail.operators.profiles import identified_records
from adtrail.session import read_table

from compare import assert_same_rows


def _rows(df):
    # The order of tags within one vertex is not part of the result.
    return [(r.id, tuple(sorted((t.tag, t.weight) for t in r.tags))) for r in df.collect()]


def test_file_key_and_generated_key_agree(spark, odd, monkeypatch):
    log = read_table(spark, odd, "ad_log")
    app_dict, words = read_table(spark, odd, "app_dict"), read_table(spark, odd, "stop_words")
    assert with_record_key(log)[1] == ["__file", "__row"]
    # The same records without a file behind them take the generated key.
    copy = spark.createDataFrame(log.collect(), log.schema)
    assert with_record_key(copy)[1] == ["__row"]
    from_file = _rows(identity_vertices(log, app_dict, words))
    assert_same_rows(from_file, _rows(identity_vertices(copy, app_dict, words)))
    # A stop list too long for the plan is joined instead.
    monkeypatch.setattr(identity, "STOP_LIST_IN_PLAN", 0)
    assert_same_rows(from_file, _rows(identity_vertices(log, app_dict, words)))
    assert_same_rows(from_file, _rows(identity_vertices(copy, app_dict, words)))
    ids_per_record = [len(r.user_ids) for r in identified_records(log).select("user_ids").collect()]
    assert len(from_file) == sum(ids_per_record)
    assert sum(1 for _, tags in from_file if tags) == len(ids_per_record)
