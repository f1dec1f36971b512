"""Preprocessing jobs over raw access lines.

Each query takes a session and the folder holding the tables. The
per-operator queries run over every parsed line (before the static filter)
so each step can be inspected on its own; ``preprocess_batch`` chains them.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from botsieve.functions import paths
from botsieve.functions.masking import mask_personal_numbers
from botsieve.functions.params import cookie_map as cookie_map_of, keep_last_per_key
from botsieve.functions.text import (has_unicode_escape, md5_upper, parse_event_time as event_time_of,
                                     strip_whitespace as strip_ws, unicode_unescape as unescape,
                                     url_decode as decode_url, utc_text)
from botsieve.operators import classify as cls
from botsieve.operators import parse
from botsieve.operators import records as rec
from botsieve.operators.extraction import (FORM_BODY, FORM_JSON, JSON_BODY, QUERY_STRING,
                                           SEARCH_FIELDS, XML_BODY, Extractor)
from botsieve.operators.preprocess import (CookieNames, Preprocess, RECORD_COLUMNS, RecordColumns,
                                           with_cookies, with_labels)
from botsieve.sources import rules as rules_mod
from botsieve.sources import tables


def _parsed(spark: SparkSession, tables_dir: str) -> DataFrame:
    return parse.parse_access_lines(tables.access_lines(spark, tables_dir))


def plan(spark: SparkSession, tables_dir: str) -> Preprocess:
    return Preprocess(parse.split_access_lines(tables.access_lines(spark, tables_dir)),
                      RecordColumns(rules_mod.load_preprocess_rules(spark, tables_dir)),
                      rules_mod.address_list(spark, tables_dir))


# --- parsing and column functions ----------------------------------------------------------


def parse_access_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _parsed(spark, tables_dir)


def reject_malformed_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return parse.reject_malformed_lines(tables.access_lines(spark, tables_dir))


def parse_event_time(spark: SparkSession, tables_dir: str) -> DataFrame:
    """ISO-8601 request times with offsets as second-precision instants, and as UTC text."""
    t = event_time_of(F.col("time_iso8601"))
    return _parsed(spark, tables_dir).select("line_id", t.alias("event_time"),
                                             utc_text(t).alias("event_text"))


def url_decode(spark: SparkSession, tables_dir: str) -> DataFrame:
    return (_parsed(spark, tables_dir)
            .where(F.lower("content_type") == "application/x-www-form-urlencoded")
            .select("line_id", decode_url(F.col("request_body")).alias("decoded")))


def unicode_unescape(spark: SparkSession, tables_dir: str) -> DataFrame:
    pieces = _parsed(spark, tables_dir).select(
        "line_id", F.posexplode(F.split(F.coalesce("http_cookie", F.lit("")), ";", -1)).alias("position", "piece"))
    with_eq = pieces.where(F.instr("piece", "=") > 0).select(
        "line_id", F.col("position").cast("int"),
        F.trim(F.substring_index("piece", "=", 1)).alias("name"),
        F.substring(F.col("piece"), F.instr("piece", "=") + 1, F.length("piece")).alias("raw"))
    return (with_eq.where(has_unicode_escape(F.col("raw")))
            .select("line_id", "position", "name", "raw", unescape(F.col("raw")).alias("decoded")))


def md5_pseudonym(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _parsed(spark, tables_dir).select("line_id", md5_upper(F.col("http_user_agent")).alias("agent_md5"))


def strip_whitespace(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _parsed(spark, tables_dir).select("line_id", strip_ws(F.col("http_user_agent")).alias("stripped"))


def cookie_map(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each parsed line's cookie header as a map of names to decoded values."""
    return _parsed(spark, tables_dir).select("line_id", cookie_map_of(F.col("http_cookie")).alias("cookies"))


def session_and_user_ids(spark: SparkSession, tables_dir: str,
                         session_cookie: str = "JSESSIONID", user_cookie: str = "userId4logCookie") -> DataFrame:
    names = CookieNames(session_cookie, user_cookie)
    return with_cookies(_parsed(spark, tables_dir), names).select(
        "line_id", "session_id", F.col("raw_user_id").alias("user_id"))


def mask_personal_data(spark: SparkSession, tables_dir: str) -> DataFrame:
    return with_cookies(_parsed(spark, tables_dir)).select(
        "line_id", mask_personal_numbers(F.col("http_cookie")).alias("masked_cookie"),
        mask_personal_numbers(F.col("raw_user_id")).alias("masked_user_id"))


def static_request_filter(spark: SparkSession, tables_dir: str) -> DataFrame:
    return plan(spark, tables_dir).kept().select("line_id", "request")


def classify_requests(spark: SparkSession, tables_dir: str) -> DataFrame:
    snapshot = rules_mod.load_preprocess_rules(spark, tables_dir)
    return with_labels(_parsed(spark, tables_dir), snapshot).select("line_id", "flight_type", "behavior_type")


def travel_type_from_referrer(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _parsed(spark, tables_dir).select(
        "line_id", cls.travel_type_from_referrer(F.col("http_referer")).alias("travel_type"))


def travel_type_from_xml(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Travel type from /page/SEGTYPE: S one way, R round trip, else Unknown."""
    body = F.col("request_body")
    doc = paths.xml_document(body, "<page", "last")
    balanced = (F.size(F.split(doc, "<page[\\s/>]", -1)) == F.size(F.split(doc, "</page>", -1)))
    parsed = F.when(balanced, paths.parse_xml_document(doc, paths.xml_schema(["/page/SEGTYPE"])))
    seg = paths.xml_first_text(parsed, "/page/SEGTYPE")
    travel = (F.when(parsed.isNull(), F.lit(cls.UNKNOWN))
              .when(seg == "S", F.lit(cls.ONE_WAY)).when(seg == "R", F.lit(cls.ROUND_TRIP))
              .otherwise(F.lit(cls.UNKNOWN)))
    return (_parsed(spark, tables_dir).where(F.lower("content_type") == "text/xml")
            .select("line_id", travel.alias("travel_type")))


def known_bad_address_flag(spark: SparkSession, tables_dir: str) -> DataFrame:
    flagged = cls.flag_known_bad(_parsed(spark, tables_dir), rules_mod.address_list(spark, tables_dir))
    return flagged.select("line_id", "remote_addr", "high_frq_ip")


def json_path_values(spark: SparkSession, tables_dir: str) -> DataFrame:
    wanted = ["$.user", "$.p[*].id", "$.contact.tel"]
    doc = paths.parse_json_object(paths.mark_numbers(F.col("request_body")), paths.json_schema(wanted))

    def text(path: str) -> Column:
        return paths.unmark_numbers(paths.json_path_value(F.col("doc"), path))

    return (_parsed(spark, tables_dir)
            .where(F.lower("content_type").startswith("application/json"))
            .select("line_id", doc.alias("doc"))
            .where(F.col("doc").isNotNull())
            .select("line_id",
                    text("$.user").alias("buyer"),
                    F.transform(paths.json_path_value(F.col("doc"), "$.p[*].id"), paths.unmark_numbers).alias("passenger_ids"),
                    text("$.contact.tel").alias("contact_tel")))


def json_to_map(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Top-level JSON members as a map; a repeated name keeps its last value."""
    m = paths.json_members(paths.mark_numbers(F.col("request_body")))
    entries = F.transform(F.map_entries(m), lambda e: F.struct(e["key"].alias("k"), paths.unmark_numbers(e["value"]).alias("v")))
    deduped = F.transform(keep_last_per_key(entries), lambda e: F.struct(e["k"].alias("key"), e["v"].alias("value")))
    return (_parsed(spark, tables_dir)
            .where(F.lower("content_type").startswith("application/json"))
            .select("line_id", F.when(m.isNotNull(), F.map_from_entries(deduped)).alias("fields")))


def xml_paths_to_map(spark: SparkSession, tables_dir: str,
                     named_paths: dict | None = None) -> DataFrame:
    named_paths = named_paths or {"NAME": "/page/P/NAME", "ID": "/page/P/ID"}
    doc = paths.xml_document(F.col("request_body"), "<page>", "first")
    parsed = paths.parse_xml_document(doc, paths.xml_schema(sorted(named_paths.values())))
    entries = [F.transform(paths.xml_texts(parsed, p), _keyed(name))
               for name, p in sorted(named_paths.items())]
    fields = F.when(parsed.isNotNull(), F.map_from_entries(F.concat(*entries)))
    return (_parsed(spark, tables_dir).where(F.lower("content_type") == "text/xml")
            .select("line_id", fields.alias("fields")))


def _keyed(name: str):
    return lambda t, i: F.struct(F.concat(F.lit(name), i.cast("string")).alias("key"), t.alias("value"))


# --- rule matching and payloads -------------------------------------------------------------


def _labeled(spark: SparkSession, tables_dir: str) -> tuple[DataFrame, Extractor]:
    snapshot = rules_mod.load_preprocess_rules(spark, tables_dir)
    return with_labels(_parsed(spark, tables_dir), snapshot), Extractor(snapshot.extraction_rules)


def match_extraction_rule(spark: SparkSession, tables_dir: str) -> DataFrame:
    df, ex = _labeled(spark, tables_dir)
    return (df.where(F.col("behavior_type").isin("Query", "Book"))
            .select("line_id", ex.rule_id().alias("rule_id")))


def _search_inputs(spark: SparkSession, tables_dir: str) -> tuple[DataFrame, Extractor]:
    df, ex = _labeled(spark, tables_dir)
    return ex.with_search_inputs(df.where(F.col("behavior_type") == "Query")), ex


def extract_search_payload(spark: SparkSession, tables_dir: str) -> DataFrame:
    df, ex = _search_inputs(spark, tables_dir)
    payload = ex.search_payload()
    return df.select("line_id", payload.alias("p")).select("line_id", *[F.col(f"p.{n}") for n in rec.SEARCH_FIELDS])


def _search_format(fmt: str, with_ok: bool):
    def query(spark: SparkSession, tables_dir: str) -> DataFrame:
        df, ex = _labeled(spark, tables_dir)
        df = ex.searches_in_format(df, fmt)
        ok = ex.search_ok()
        if with_ok:
            return df.select("line_id", ok.alias("payload_ok"),
                             *[F.when(ok, ex.format_field(fmt, n)).alias(n) for n in SEARCH_FIELDS])
        return df.select("line_id", *[ex.format_field(fmt, n).alias(n) for n in SEARCH_FIELDS])
    return query


search_from_query_string = _search_format(QUERY_STRING, False)
search_from_form_body = _search_format(FORM_BODY, False)
search_from_form_json = _search_format(FORM_JSON, True)
search_from_json_body = _search_format(JSON_BODY, True)
search_from_xml_body = _search_format(XML_BODY, True)


def _booking_inputs(spark: SparkSession, tables_dir: str) -> tuple[DataFrame, Extractor]:
    df, ex = _labeled(spark, tables_dir)
    return ex.with_booking_inputs(df.where(F.col("behavior_type") == "Book")), ex


def extract_booking_payload(spark: SparkSession, tables_dir: str) -> DataFrame:
    df, ex = _booking_inputs(spark, tables_dir)
    df = df.withColumn("booking_raw", ex.booking_raw())
    return df.select("line_id", ex.booking_payload().alias("p")).select(
        "line_id", *[F.col(f"p.{n}") for n in rec.BOOKING_FIELDS])


_XML_BOOKING_COLUMNS = ["bookUserId", "bookUnUserId", "psgName", "psgType", "idType", "idCard",
                        "contractName", "contractPhone", "depCity", "arrCity", "flightDate", "cabin",
                        "flightNo"]
_JSON_BOOKING_COLUMNS = ["bookUserId", "psgName", "idType", "idCard", "contractName", "contractPhone",
                         "depCity", "arrCity", "flightDate", "flightNo", "cabin"]


def _booking_format(fmt: str, columns: list[str]):
    def query(spark: SparkSession, tables_dir: str) -> DataFrame:
        df, ex = _booking_inputs(spark, tables_dir)
        kind = XML_BODY if fmt == XML_BODY else JSON_BODY
        ok = F.coalesce(ex.booking_ok(), F.lit(False))
        return df.where(F.col("format") == fmt).select(
            "line_id", ok.alias("ok"), *[F.when(ok, ex.booking_field(kind, c)).alias(c) for c in columns])
    return query


booking_from_xml = _booking_format(XML_BODY, _XML_BOOKING_COLUMNS)
booking_from_json = _booking_format(JSON_BODY, _JSON_BOOKING_COLUMNS)
booking_from_form_json = _booking_format(FORM_JSON, _JSON_BOOKING_COLUMNS)


def hash_booking_identities(spark: SparkSession, tables_dir: str) -> DataFrame:
    df, ex = _booking_inputs(spark, tables_dir)
    return (df.withColumn("raw", ex.booking_raw()).where(F.col("raw").isNotNull())
            .select("line_id", md5_upper(F.col("raw.contractPhone")).alias("contract_phone_hash"),
                    F.transform(F.col("raw.idCard"), md5_upper).alias("id_card_hash")))


# --- records ---------------------------------------------------------------------------------


def preprocess_batch(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Clean, masked, labeled processed records of every kept access line."""
    return plan(spark, tables_dir).records().select(*RECORD_COLUMNS)


def choose_itinerary(spark: SparkSession, tables_dir: str) -> DataFrame:
    return plan(spark, tables_dir).records().select("line_id", "flight_date", "dep_city", "arr_city")


def export_processed_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return rec.export_processed_lines(plan(spark, tables_dir).records())


def route_processed_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Search records to topic 'search', bookings to 'booking'; Other goes nowhere."""
    return rec.route_lines(plan(spark, tables_dir).records())
