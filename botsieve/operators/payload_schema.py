"""Field lists of the search and booking payloads carried by processed records."""

from __future__ import annotations

from pyspark.sql import types as T

SEARCH_PAYLOAD = T.StructType([
    T.StructField("isEmpty", T.BooleanType()),
    T.StructField("flightType", T.IntegerType()),
    T.StructField("queryTime", T.StringType()),
    T.StructField("queryUserId", T.StringType()),
    T.StructField("queryUnUserId", T.StringType()),
    T.StructField("queryIp", T.StringType()),
    T.StructField("depCity", T.StringType()),
    T.StructField("arrCity", T.StringType()),
    T.StructField("flightDate", T.StringType()),
    T.StructField("adultNum", T.StringType()),
    T.StructField("childNum", T.StringType()),
    T.StructField("infantNum", T.StringType()),
    T.StructField("country", T.StringType()),
    T.StructField("travelType", T.IntegerType()),
])

_LIST = T.ArrayType(T.StringType())

BOOKING_PAYLOAD = T.StructType([
    T.StructField("flightType", T.IntegerType()),
    T.StructField("travelType", T.IntegerType()),
    T.StructField("bookTime", T.StringType()),
    T.StructField("bookUserId", T.StringType()),
    T.StructField("bookUnUserId", T.StringType()),
    T.StructField("bookIp", T.StringType()),
    T.StructField("psgName", _LIST),
    T.StructField("psgType", _LIST),
    T.StructField("idType", _LIST),
    T.StructField("idCard", _LIST),
    T.StructField("contractName", T.StringType()),
    T.StructField("contractPhone", T.StringType()),
    T.StructField("bookAgent", T.StringType()),
    T.StructField("depCity", _LIST),
    T.StructField("arrCity", _LIST),
    T.StructField("flightDate", _LIST),
    T.StructField("flightNo", _LIST),
    T.StructField("cabin", _LIST),
])

SEARCH_FIELDS = [f.name for f in SEARCH_PAYLOAD.fields]
BOOKING_FIELDS = [f.name for f in BOOKING_PAYLOAD.fields]
