"""The six-block funnel report and the dictionary file jobs against their definitions."""

from __future__ import annotations

import re

import pytest

from adtrail.plans import reports

from compare import assert_same_rows

BLOCKS = {
    "location": (reports.report_location_core, ("provincename", "cityname")),
    "carrier": (reports.report_carrier_core, ("pname",)),
    "network": (reports.report_network_core, ("net_type",)),
    "device_type": (reports.report_device_type_core, ("devicetypes",)),
    "os": (reports.report_os_core, ("clientname",)),
    "media": (reports.report_media_core, ("appname",)),
}


@pytest.mark.parametrize("tables", ["sf001", "odd"])
def test_each_block_equals_its_report(spark, request, tables):
    tables_dir = request.getfixturevalue(tables)
    all_blocks = [tuple(r) for r in reports.funnel_all_dimensions(spark, tables_dir).collect()]
    assert len(all_blocks) == len({r[:3] for r in all_blocks})
    for name, (job, keys) in BLOCKS.items():
        report = job(spark, tables_dir)
        measures = [c for c in report.columns if c not in keys]
        expected = []
        for r in report.collect():
            k = [r[c] for c in keys] + [""] * (2 - len(keys))
            expected.append((name, *k, *[r[m] for m in measures]))
        assert_same_rows([r for r in all_blocks if r[0] == name], expected)


_LOW = re.compile(r"^[\x00-\x20]+|[\x00-\x20]+$")


def _java_tab_fields(line):
    return re.sub(r"\t+$", "", line).split("\t") if line else [""]
