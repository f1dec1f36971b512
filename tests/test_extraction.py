"""Payload extraction on small made-up requests and rules."""

from pyspark.sql import functions as F

from botsieve.functions.params import cookie_value
from botsieve.operators import parse
from botsieve.operators.extraction import Extractor
from botsieve.sources.rules import ExtractionRule

FIELDS = ["query_dep_city", "query_arr_city", "query_flight_date", "query_adult_num", "query_child_num",
          "query_infant_num", "query_country", "query_travel_type"]
BOOK = ["book_user_id", "book_un_user_id", "book_psg_name", "book_psg_fir_name", "book_psg_type", "book_id_type",
        "book_id_card", "book_contract_name", "book_contract_phone", "book_dep_city", "book_arr_city",
        "book_flight_date", "book_cabin", "book_flight_no"]
FLAGS = ["is_normal_get", "is_normal_form", "is_application_json", "is_text_xml", "is_json", "is_xml"]


def rule(id_, behavior, pattern, method, flags=(), field=None, paths=None, flight=0):
    values = {"id": id_, "flight_type": flight, "behavior_type": behavior, "request_match_expression": pattern,
              "request_method": method, "form_data_field": field}
    values.update({f: f in flags for f in FLAGS})
    values.update({k: None for k in FIELDS + BOOK})
    values.update(paths or {})
    return ExtractionRule(values)


SEARCH_NAMES = dict(zip(FIELDS[:7], ["dep", "arr", "date", "adt", "chd", "inf", "country"]))
JSON_PATHS = dict(zip(FIELDS[:7], ["$.dep", "$.arr", "$.date", "$.adt", "$.chd", "$.inf", "$.c"]))
XML_PATHS = dict(zip(FIELDS[:7], ["/page/DEP", "/page/ARR", "/page/DATE", "/page/ADT", "/page/CHD", "/page/INF",
                                  "/page/CTRY"]))
BOOK_JSON = {"book_user_id": "$.user", "book_psg_name": "$.p[*].given", "book_psg_fir_name": "$.p[*].family",
             "book_id_type": "$.p[*].t", "book_id_card": "$.p[*].id", "book_contract_name": "$.contact.name",
             "book_contract_phone": "$.contact.tel", "book_dep_city": "$.dep", "book_arr_city": "$.arr",
             "book_flight_date": "$.date", "book_cabin": "$.cabin", "book_flight_no": "$.flight"}
BOOK_XML = {"book_user_id": "/page/USERID", "book_psg_name": "/page/P/NAME", "book_id_card": "/page/P/ID",
            "book_contract_name": "/page/WHO", "book_contract_phone": "/page/TEL", "book_dep_city": "/page/SEG/DEP"}

RULES = (
    rule(1, 0, "(GET )?/s\\?.*", "GET", ["is_normal_get"], paths=SEARCH_NAMES),
    rule(2, 0, "/s/form", "post", ["is_normal_form"], paths=SEARCH_NAMES),
    rule(3, 0, "/s/fj", "POST", ["is_json"], field="json", paths=JSON_PATHS),
    rule(4, 0, "/s/xml", "POST", ["is_text_xml", "is_xml"], paths=XML_PATHS, flight=1),
    rule(5, 0, "/s/api", "POST", ["is_application_json", "is_json"], paths=JSON_PATHS),
    rule(6, 1, "/b/json", "POST", ["is_application_json", "is_json"], paths=BOOK_JSON),
    rule(7, 1, "/b/xml", "POST", ["is_text_xml", "is_xml"], paths=BOOK_XML),
    rule(8, 1, "/b/form", "POST", ["is_json"], field="order", paths=BOOK_JSON),
)

SCHEMA = ("line_id long, request string, request_method string, content_type string, request_body string, "
          "behavior_type string, travel_type string")


def lines(spark, rows):
    return spark.createDataFrame(rows, SCHEMA)


def search(spark, rows):
    ex = Extractor(RULES)
    df = ex.with_search_inputs(lines(spark, rows))
    return {r["line_id"]: r for r in df.select("line_id", "rule_id", "format",
                                                ex.search_payload().alias("p")).collect()}


def booking(spark, rows):
    ex = Extractor(RULES)
    df = ex.with_booking_inputs(lines(spark, rows)).withColumn("booking_raw", ex.booking_raw())
    return {r["line_id"]: r for r in df.select("line_id", "format", "booking_raw",
                                                ex.booking_payload().alias("p")).collect()}


def test_search_formats(spark):
    body_json = '{"dep":"CAN","arr":"WUH","date":"20240220","adt":1,"chd":"0"}'
    import urllib.parse
    rows = [
        (1, "GET /s?dep=CAN&arr=WUH&dep=PEK&date=2024-02-20&x=a=b HTTP/1.1", "get", "", "", "Query", "OneWay"),
        (2, "/s/form", "POST", "application/x-www-form-urlencoded", "dep=A+B&arr=%E4%B8%AD&adt=%zz", "Query", "Unknown"),
        (3, "/s/fj", "POST", "application/x-www-form-urlencoded", "src=web&json=" + urllib.parse.quote(body_json),
         "Query", "RoundTrip"),
        (4, "/s/fj", "POST", "application/x-www-form-urlencoded", "src=web", "Query", "Unknown"),
        (5, "/s/xml", "POST", "TEXT/XML", '<?xml version="1.0"?><page><DEP>CAN</DEP><ARR/></page>junk', "Query", "Unknown"),
        (6, "/s/xml", "POST", "text/xml", "<page><DEP>CAN</page>", "Query", "Unknown"),
        (7, "/s/api", "POST", "application/json", '{"dep":"A\\x22B","arr":"C"}', "Query", "Unknown"),
        (8, "/s/api", "POST", "application/json;charset=UTF-8", '{"dep":"A"}', "Query", "Unknown"),
        (9, "/nothing", "GET", "", "", "Query", "Unknown"),
    ]
    got = search(spark, rows)
    p = got[1]["p"]
    assert (p["depCity"], p["arrCity"], p["flightDate"], p["adultNum"], p["country"]) == ("PEK", "WUH", "2024-02-20", "", "")
    assert p["travelType"] == 0 and p["flightType"] == 0 and p["isEmpty"] is False
    p = got[2]["p"]
    assert (p["depCity"], p["arrCity"], p["adultNum"]) == ("A B", "中", "")
    p = got[3]["p"]
    assert (p["depCity"], p["flightDate"], p["adultNum"], p["country"]) == ("CAN", "20240220", "1", "")
    assert got[4]["p"] is None and got[4]["format"] == "form_json"
    p = got[5]["p"]
    assert (p["depCity"], p["arrCity"], p["flightType"]) == ("CAN", "", 1)
    assert got[6]["p"] is None
    assert got[7]["p"]["depCity"] == 'A"B'
    assert got[8]["format"] is None and got[8]["p"] is None  # content type with parameters
    assert got[9]["rule_id"] is None and got[9]["p"] is None


def test_booking_formats(spark):
    import urllib.parse
    one = '{"user":"U1","p":[{"family":"A","given":"B","t":"NI","id":"D1"}],"contact":{"name":"AB","tel":"138"},' \
          '"dep":"CAN","arr":"WUH","date":"2024-03-01","flight":"QZ1","cabin":"Y"}'
    two = '{"user":"U2","p":[{"given":"B","id":"D1"},{"family":"C","given":"D","id":"D2"}],"dep":"CAN"}'
    xml = "<page><USERID>U3</USERID><P><NAME>A</NAME><ID>D1</ID></P><P><NAME>B</NAME><ID>D2</ID></P>" \
          "<WHO>A|x</WHO><TEL>13800000000/0</TEL><SEG><DEP>CAN</DEP></SEG><SEG><DEP>WUH</DEP></SEG></page>"
    rows = [
        (1, "/b/json", "POST", "application/json", one, "Book", "OneWay"),
        (2, "/b/json", "POST", "application/json", two, "Book", "Unknown"),
        (3, "/b/xml", "POST", "text/xml", xml, "Book", "Unknown"),
        (4, "/b/form", "POST", "application/x-www-form-urlencoded", "order=" + urllib.parse.quote("[" + one + "]"),
         "Book", "Unknown"),
        (5, "/b/json", "POST", "application/json", '{"user":', "Book", "Unknown"),
        (6, "/b/json", "POST", "application/json", '{"user":"U","contact":{"name":"Q\\x22"}}', "Book", "Unknown"),
    ]
    got = booking(spark, rows)
    raw = got[1]["booking_raw"]
    assert raw["psgName"] == ["AB"] and raw["idCard"] == ["D1"] and raw["depCity"] == ["CAN"]
    assert raw["flightNo"] == ["QZ1"] and raw["psgType"] is None and raw["bookUnUserId"] is None
    p = got[1]["p"]
    import hashlib
    assert p["contractPhone"] == hashlib.md5(b"138").hexdigest().upper()
    assert p["idCard"] == [hashlib.md5(b"D1").hexdigest().upper()] and p["travelType"] == 0
    assert got[2]["booking_raw"]["psgName"] == ["B", "CD"]
    assert got[2]["booking_raw"]["contractPhone"] is None and got[2]["p"]["contractPhone"] is None
    raw = got[3]["booking_raw"]
    assert raw["bookUserId"] == "U3" and raw["psgName"] == ["A", "B"] and raw["depCity"] == ["CAN", "WUH"]
    assert raw["contractName"] == "A" and raw["contractPhone"] == "13800000000" and raw["flightNo"] is None
    assert got[4]["booking_raw"]["psgName"] == ["AB"]
    assert got[5]["booking_raw"] is None and got[5]["p"] is None
    assert got[6]["booking_raw"]["contractName"] == 'Q"'


def test_a_line_is_split_once_however_many_fields_are_read(spark):
    fields = [F.lit(f"f{i}") for i in range(11)] + [F.col("id").cast("string")]
    lines = spark.range(3).select(F.col("id").alias("line_id"), F.concat_ws("#CS#", *fields).alias("value"))
    parsed = parse.parse_access_lines(lines).where("request = 'f1' AND remote_addr = 'f6'")
    assert parsed._jdf.queryExecution().optimizedPlan().toString().count("split(") == 1
    assert sorted((r["line_id"], r["request"], r["connection_active"]) for r in parsed.collect()) == [(i, "f1", i) for i in range(3)]


def test_the_last_cookie_that_decodes_wins(spark):
    headers = {"s=1; s=2": "2", "s=1; s=%zz": "1", "s=1; s=; xs=3": "1", "xs=3": None, " s =a=b;t=1": "a=b"}
    df = spark.createDataFrame([(h,) for h in headers], "h string").select("h", cookie_value(F.col("h"), "s").alias("v"))
    assert {r["h"]: r["v"] for r in df.collect()} == headers
