"""Schema of the ad log: 85 positional fields of a comma-delimited log line.

The order is the field order of the raw text log and of the stored Parquet table.
Flags and codes are integers, money is double, coordinates and ids are strings.
"""

from __future__ import annotations

from pyspark.sql import types as T

# The 85 log columns, in field order, as "name type".
LOG_COLUMNS_DDL = (
    "sessionid string", "advertisersid int", "adorderid int", "adcreativeid int", "adplatformproviderid int",
    "sdkversion string", "adplatformkey string", "putinmodeltype int", "requestmode int", "adprice double",
    "adppprice double", "requestdate string", "ip string", "appid string", "appname string",
    "uuid string", "device string", "client int", "osversion string", "density string",
    "pw int", "ph int", "long string", "lat string", "provincename string",
    "cityname string", "ispid int", "ispname string", "networkmannerid int", "networkmannername string",
    "iseffective int", "isbilling int", "adspacetype int", "adspacetypename string", "devicetype int",
    "processnode int", "apptype int", "district string", "paymode int", "isbid int",
    "bidprice double", "winprice double", "iswin int", "cur string", "rate double",
    "cnywinprice double", "imei string", "mac string", "idfa string", "openudid string",
    "androidid string", "rtbprovince string", "rtbcity string", "rtbdistrict string", "rtbstreet string",
    "storeurl string", "realip string", "isqualityapp int", "bidfloor double", "aw int",
    "ah int", "imeimd5 string", "macmd5 string", "idfamd5 string", "openudidmd5 string",
    "androididmd5 string", "imeisha1 string", "macsha1 string", "idfasha1 string", "openudidsha1 string",
    "androididsha1 string", "uuidunknow string", "userid string", "iptype int", "initbidprice double",
    "adpayment double", "agentrate double", "lomarkrate double", "adxrate double", "title string",
    "keywords string", "tagid string", "callbackdate string", "channelid string", "mediatype int",
)

_TYPES = {"string": T.StringType(), "int": T.IntegerType(), "double": T.DoubleType()}

LOG_SCHEMA: T.StructType = T.StructType(
    [T.StructField(name, _TYPES[kind], True) for name, kind in (c.split() for c in LOG_COLUMNS_DDL)]
)
LOG_COLUMNS: list[str] = [f.name for f in LOG_SCHEMA.fields]
LOG_FIELD_COUNT = len(LOG_COLUMNS)

STRING_COLUMNS = [f.name for f in LOG_SCHEMA.fields if isinstance(f.dataType, T.StringType)]
INT_COLUMNS = [f.name for f in LOG_SCHEMA.fields if isinstance(f.dataType, T.IntegerType)]
DOUBLE_COLUMNS = [f.name for f in LOG_SCHEMA.fields if isinstance(f.dataType, T.DoubleType)]
