"""Rule-driven extraction of search and booking payloads from requests.

Each search or booking request is matched to the extraction rule with the
greatest id among those whose behavior, method (any case) and URL pattern
(full match) fit. The rule names, for each output field, a parameter name, a
JSONPath or an XPath, and flags saying which body formats it reads. The first
applicable format wins.

Rules are a small table compiled into literal expressions: the rule choice is
one CASE chain, each body is parsed at most once per row (pairs, JSON or XML,
with a schema covering every path of the rule set) and each rule's fields are
plain accesses into the parsed value.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from botsieve.functions import paths
from botsieve.functions import sqltext as sql
from botsieve.functions.params import query_string
from botsieve.functions.text import full_match, md5_upper, url_decode
from botsieve.operators.classify import BEHAVIOR_CODES, travel_code
from botsieve.operators.payload_schema import BOOKING_PAYLOAD, SEARCH_PAYLOAD
from botsieve.sources.rules import ExtractionRule

SEARCH_FIELDS = ["depCity", "arrCity", "flightDate", "adultNum", "childNum", "infantNum", "country"]
SEARCH_PATHS = {
    "depCity": "query_dep_city", "arrCity": "query_arr_city", "flightDate": "query_flight_date",
    "adultNum": "query_adult_num", "childNum": "query_child_num",
    "infantNum": "query_infant_num", "country": "query_country",
}
BOOKING_PATHS = {
    "bookUserId": "book_user_id", "bookUnUserId": "book_un_user_id", "psgName": "book_psg_name",
    "psgFirName": "book_psg_fir_name", "psgType": "book_psg_type", "idType": "book_id_type",
    "idCard": "book_id_card", "contractName": "book_contract_name",
    "contractPhone": "book_contract_phone", "depCity": "book_dep_city", "arrCity": "book_arr_city",
    "flightDate": "book_flight_date", "cabin": "book_cabin", "flightNo": "book_flight_no",
}

BOOKING_RAW_COLUMNS = ["bookUserId", "bookUnUserId", "psgName", "psgType", "idType", "idCard",
                       "contractName", "contractPhone", "depCity", "arrCity", "flightDate", "cabin",
                       "flightNo"]

# Format names.
QUERY_STRING, FORM_BODY, FORM_JSON, XML_BODY, JSON_BODY = (
    "query_string", "form_body", "form_json", "xml_body", "json_body")

#: SQL text of the request method in upper case. Most are written so, and turning text to upper case is slow.
UPPER_METHOD = "(CASE WHEN request_method IN ('GET', 'POST') THEN request_method ELSE upper(request_method) END)"

_STRING_LIST = "array<string>"
_NULL_LIST = "CAST(NULL AS ARRAY<STRING>)"


def _unquote_sql(x: str) -> str:
    """SQL text turning a literal backslash-x22 into a double quote."""
    return f"regexp_replace({x}, {sql.lit(chr(92) * 2 + 'x22')}, '\"')"


def _is(ct: Column, value: str) -> Column:
    return F.lower(ct) == value


def _first_of(branches: list[tuple[str, str]]) -> str:
    """SQL text: the value of the first true condition, else NULL."""
    if not branches:
        return "CAST(NULL AS STRING)"
    return "(CASE " + " ".join(f"WHEN {c} THEN '{v}'" for c, v in branches) + " END)"


def _flag(rule: ExtractionRule, name: str) -> bool:
    return bool(rule.values.get(name))


def _nonempty(c: Column) -> Column:
    return c.isNotNull() & (c != "")


def restore_quotes(text: Column) -> Column:
    """Turn a literal backslash-x22 (an escaped quote in logged bodies) into a JSON quote."""
    return F.regexp_replace(text, r"\\x22", r'\\"')


def strip_brackets(text: Column) -> Column:
    """Remove one leading '[' and one trailing ']' when both are present."""
    return F.when(text.startswith("[") & text.endswith("]") & (F.length(text) >= 2),
                  F.substring(text, F.lit(2), F.length(text) - 2)).otherwise(text)


def add_in_steps(df: DataFrame, steps: list[dict[str, Column]]) -> DataFrame:
    """Add columns step by step; each step may read what the steps before it added."""
    return reduce(DataFrame.withColumns, steps, df)


def settled(df: DataFrame, *names: str) -> DataFrame:
    """The same rows, with some columns computed before any later filter.

    A filter on a computed column is moved down to the scan, where it computes the column again, and all
    that the column is made of once for each mention. It is not moved past a generator.
    """
    others = [c for c in df.columns if c not in names]
    return df.select(*others, F.inline(F.array(F.struct(*names))))


def apart(value: Column) -> Column:
    """The same value, computed outside whole-stage code.

    Spark puts consecutive steps into one generated method. With all rules in it, that method is larger
    than the JVM compiles, and runs interpreted. A step with a lambda has small methods of its own. The
    value stands outside the lambda's array, as what is inside one is not compiled at all.
    """
    return F.when(F.exists(F.array(F.lit(True)), lambda x: x), value)


class Extractor:
    """Extraction rules of one snapshot, compiled against a parsed-lines DataFrame.

    The input needs line_id, request, request_method, content_type,
    request_body, http_referer and behavior_type.
    """

    def __init__(self, rules: tuple[ExtractionRule, ...]):
        self.rules = tuple(sorted(rules, key=lambda r: r.id, reverse=True))
        self.search_rules = [r for r in self.rules if r.behavior_type == BEHAVIOR_CODES["Query"]]
        self.booking_rules = [r for r in self.rules if r.behavior_type == BEHAVIOR_CODES["Book"]]
        self.search_json_schema = paths.json_schema(sorted({
            r.values[SEARCH_PATHS[f]] for r in self.search_rules for f in SEARCH_FIELDS
            if r.values.get(SEARCH_PATHS[f]) and (_flag(r, "is_json") or _flag(r, "is_application_json"))
            and r.values[SEARCH_PATHS[f]].startswith("$")}))
        self.search_xml_schema = paths.xml_schema(sorted({
            r.values[SEARCH_PATHS[f]] for r in self.search_rules for f in SEARCH_FIELDS
            if r.values.get(SEARCH_PATHS[f]) and _flag(r, "is_xml")
            and r.values[SEARCH_PATHS[f]].startswith("/")}))
        self.booking_json_schema = paths.json_schema(sorted({
            r.values[c] for r in self.booking_rules for c in BOOKING_PATHS.values()
            if r.values.get(c) and r.values[c].startswith("$") and _flag(r, "is_json")}))
        self.booking_xml_schema = paths.xml_schema(sorted({
            r.values[c] for r in self.booking_rules for c in BOOKING_PATHS.values()
            if r.values.get(c) and r.values[c].startswith("/") and _flag(r, "is_xml")}))

    # --- rule choice -------------------------------------------------------------------------

    def rule_id(self, rules: list[ExtractionRule] | None = None) -> Column:
        """Greatest id among rules (by default all) fitting behavior, method and URL; NULL if none."""
        branches = []
        for r in self.rules if rules is None else rules:
            if r.request_match_expression is None or r.request_method is None:
                continue
            behavior = "Query" if r.behavior_type == 0 else "Book" if r.behavior_type == 1 else None
            if behavior is None:
                continue
            # The method comes last: turning it to upper case costs more than a pattern that fails early.
            cond = (f"behavior_type = {sql.lit(behavior)} AND "
                    f"{sql.full_match('request', r.request_match_expression)} AND "
                    f"{UPPER_METHOD} = {sql.lit(r.request_method.upper())}")
            branches.append(f"WHEN {cond} THEN {sql.lit(r.id)}")
        if not branches:
            return F.lit(None).cast("bigint")
        return F.expr(f"CAST(CASE {' '.join(branches)} END AS BIGINT)")

    @staticmethod
    def _case_rule(rules, build, default: str = "NULL") -> str:
        """SQL text: CASE rule_id WHEN id THEN build(rule) ... END."""
        branches = []
        for r in rules:
            value = build(r)
            if value is not None:
                branches.append((r.id, value))
        return sql.case_by("rule_id", branches, default)

    # --- search ------------------------------------------------------------------------------

    def search_format(self, r: ExtractionRule) -> str:
        """SQL text: the first search format rule ``r`` can read for the current row."""
        method, ct = UPPER_METHOD, "lower(content_type)"
        body = "(request_body IS NOT NULL AND request_body <> '')"
        branches = []
        if _flag(r, "is_normal_get"):
            branches.append((f"{method} = 'GET'", QUERY_STRING))
        if _flag(r, "is_normal_form"):
            branches.append((f"{method} = 'POST'", FORM_BODY))
        if _flag(r, "is_json") and r.form_data_field is not None and not _flag(r, "is_normal_form"):
            branches.append((f"{method} = 'POST'", FORM_JSON))
        if _flag(r, "is_text_xml") and _flag(r, "is_xml"):
            branches.append((f"{method} = 'POST' AND {ct} = 'text/xml' AND {body}", XML_BODY))
        if _flag(r, "is_application_json"):
            branches.append((f"{method} = 'POST' AND {ct} = 'application/json' AND {body}", JSON_BODY))
        return _first_of(branches)

    def with_search_inputs(self, df: DataFrame) -> DataFrame:
        """Add the columns of ``search_inputs``."""
        return add_in_steps(df, self.search_inputs())

    def searches_in_format(self, df: DataFrame, fmt: str) -> DataFrame:
        """Searches that one format is read from, with the columns of ``search_inputs``. Other bodies are not parsed."""
        rule, which, *bodies = self.search_inputs()
        searches = add_in_steps(settled(df, "behavior_type").where(F.col("behavior_type") == "Query"), [rule, which])
        return add_in_steps(settled(searches, "rule_id", "format").where(F.col("format") == fmt), bodies)

    def search_inputs(self) -> list[dict[str, Column]]:
        """Steps that add rule_id, format and the parsed body each format needs (one parse per row)."""
        fmt = F.col("format")
        form_json = F.expr(self._case_rule(
            [r for r in self.search_rules if r.form_data_field is not None],
            lambda r: sql.url_decode(sql.last_param("request_body", r.form_data_field))))
        json_text = F.when(fmt == FORM_JSON, form_json).when(
            fmt == JSON_BODY, restore_quotes(F.col("request_body")))
        xml_doc = paths.xml_document(F.col("request_body"), "<page>", "first")
        return [
            {"rule_id": apart(self.rule_id(self.search_rules))},
            {"format": apart(F.expr(self._case_rule(self.search_rules, self.search_format, "CAST(NULL AS STRING)")))},
            {"qs": F.when(fmt == QUERY_STRING, query_string(F.col("request"))),
             "json_text": apart(json_text),
             "xml_doc": F.when(fmt == XML_BODY, paths.parse_xml_document(xml_doc, self.search_xml_schema))},
            {"json_doc": paths.parse_json_object(F.col("json_text"), self.search_json_schema)},
        ]

    def _search_leaf(self, r: ExtractionRule, fmt: str, name: str) -> str:
        """SQL text of one search field as rule ``r`` reads it with format ``fmt``."""
        p = r.values.get(SEARCH_PATHS[name])
        if p is None:
            return "''"
        if fmt == QUERY_STRING:
            return f"coalesce({sql.last_param('qs', p)}, '')"
        if fmt == FORM_BODY:
            return f"coalesce({sql.url_decode(sql.last_param('request_body', p))}, '')"
        if fmt in (FORM_JSON, JSON_BODY):
            if not p.startswith("$"):
                return "''"
            v = f"coalesce(CAST({paths.json_path_sql('json_doc', p)} AS STRING), '')"
            return f"regexp_replace({v}, {sql.lit(chr(92) * 2 + 'x22')}, '\"')" if fmt == JSON_BODY else v
        if not p.startswith("/"):
            return "''"
        return f"coalesce(get({paths.xml_texts_sql('xml_doc', p)}, 0), '')"

    @staticmethod
    def search_rule_allows(r: ExtractionRule, fmt: str) -> bool:
        """Whether a rule's flags let it ever read a search payload with ``fmt``."""
        if fmt == QUERY_STRING:
            return _flag(r, "is_normal_get")
        if fmt == FORM_BODY:
            return _flag(r, "is_normal_form")
        if fmt == FORM_JSON:
            return _flag(r, "is_json") and r.form_data_field is not None and not _flag(r, "is_normal_form")
        if fmt == XML_BODY:
            return _flag(r, "is_text_xml") and _flag(r, "is_xml")
        return _flag(r, "is_application_json")

    def format_field(self, fmt: str, name: str) -> Column:
        """One of the seven search fields as read by one format."""
        rules = [r for r in self.search_rules if self.search_rule_allows(r, fmt)]
        return F.expr(self._case_rule(rules, lambda r: self._search_leaf(r, fmt, name),
                                      "CAST(NULL AS STRING)"))

    def search_ok(self) -> Column:
        fmt = F.col("format")
        return (F.when(fmt.isin(QUERY_STRING, FORM_BODY), F.lit(True))
                .when(fmt.isin(FORM_JSON, JSON_BODY), F.col("json_doc").isNotNull())
                .when(fmt == XML_BODY, F.col("xml_doc").isNotNull()))

    def search_payload(self) -> Column:
        """The search payload struct (NULL without rule, format or readable body)."""
        fmt = F.col("format")

        def field(name: str) -> Column:
            chain = None
            for f in (QUERY_STRING, FORM_BODY, FORM_JSON, XML_BODY, JSON_BODY):
                v = self.format_field(f, name)
                chain = F.when(fmt == f, v) if chain is None else chain.when(fmt == f, v)
            return chain

        flight = F.expr(self._case_rule(self.search_rules, lambda r: sql.lit(r.flight_type), "NULL"))
        payload = F.struct(
            F.lit(False).alias("isEmpty"),
            flight.cast("int").alias("flightType"),
            F.lit(None).cast("string").alias("queryTime"),
            F.lit(None).cast("string").alias("queryUserId"),
            F.lit(None).cast("string").alias("queryUnUserId"),
            F.lit(None).cast("string").alias("queryIp"),
            *[field(n).alias(n) for n in SEARCH_FIELDS],
            travel_code(F.col("travel_type")).cast("int").alias("travelType"),
        )
        return F.when(fmt.isNotNull() & F.coalesce(self.search_ok(), F.lit(False)), payload) \
            .cast(SEARCH_PAYLOAD)

    # --- booking -----------------------------------------------------------------------------

    def booking_format(self, r: ExtractionRule) -> str:
        """SQL text: the first booking format rule ``r`` can read for the current row."""
        ct = "lower(content_type)"
        body = "(request_body IS NOT NULL AND request_body <> '')"
        branches = []
        if _flag(r, "is_text_xml") and _flag(r, "is_xml"):
            branches.append((f"{ct} = 'text/xml' AND {body}", XML_BODY))
        if _flag(r, "is_application_json") and _flag(r, "is_json") and not _flag(r, "is_normal_form"):
            branches.append((f"{ct} = 'application/json' AND {body}", JSON_BODY))
        if (_flag(r, "is_json") and r.form_data_field is not None
                and not _flag(r, "is_normal_form") and not _flag(r, "is_application_json")):
            branches.append(("true", FORM_JSON))
        return _first_of(branches)

    def with_booking_inputs(self, df: DataFrame) -> DataFrame:
        """Add the columns of ``booking_inputs``."""
        return add_in_steps(df, self.booking_inputs())

    def booking_inputs(self) -> list[dict[str, Column]]:
        """Steps that add rule_id, format and the parsed JSON or XML body."""
        fmt = F.col("format")
        form_text = F.expr(self._case_rule(
            [r for r in self.booking_rules if r.form_data_field is not None],
            lambda r: sql.url_decode(sql.last_param("request_body", r.form_data_field))))
        json_text = F.when(fmt == JSON_BODY, F.col("request_body")).when(
            fmt == FORM_JSON, strip_brackets(F.col("form_text")))
        xml_doc = paths.xml_document(F.col("request_body"), "<page>", "first")
        return [
            {"rule_id": apart(self.rule_id(self.booking_rules))},
            {"format": apart(F.expr(self._case_rule(self.booking_rules, self.booking_format, "CAST(NULL AS STRING)")))},
            {"form_text": apart(F.when(fmt == FORM_JSON, form_text))},
            {"json_text": apart(restore_quotes(json_text)),
             "xml_doc": F.when(fmt == XML_BODY, paths.parse_xml_document(xml_doc, self.booking_xml_schema))},
            {"json_doc": paths.parse_json_object(F.col("json_text"), self.booking_json_schema)},
        ]

    def _booking_xml_leaf(self, r: ExtractionRule, column: str) -> str:
        def texts(key):
            p = r.values.get(BOOKING_PATHS[key])
            if p is None or not p.startswith("/"):
                return _NULL_LIST
            t = paths.xml_texts_sql("xml_doc", p)
            return f"(CASE WHEN size({t}) > 0 THEN {t} END)"

        if column in ("bookUserId", "bookUnUserId"):
            return f"get({texts(column)}, 0)"
        if column == "contractName":
            return f"substring_index(get({texts(column)}, 0), '|', 1)"
        if column == "contractPhone":
            return f"substring_index(get({texts(column)}, 0), '/', 1)"
        if column == "flightNo":
            return _NULL_LIST
        return texts(column)

    def _booking_json_value(self, r: ExtractionRule, key: str) -> str | None:
        p = r.values.get(BOOKING_PATHS[key])
        if p is None or not p.startswith("$"):
            return None
        v = paths.json_path_sql("json_doc", p)
        if paths.has_list_step(p):
            return f"transform(CAST({v} AS ARRAY<STRING>), t -> {_unquote_sql('t')})"
        return _unquote_sql(f"CAST({v} AS STRING)")

    def _booking_json_list(self, r: ExtractionRule, key: str) -> str:
        v = self._booking_json_value(r, key)
        if v is None:
            return _NULL_LIST
        if paths.has_list_step(r.values[BOOKING_PATHS[key]]):
            return v
        return f"(CASE WHEN {v} IS NOT NULL THEN array({v}) END)"

    def _booking_json_leaf(self, r: ExtractionRule, column: str) -> str:
        if column == "psgType":
            return _NULL_LIST
        if column == "bookUnUserId":
            return "CAST(NULL AS STRING)"
        if column in ("bookUserId", "contractName", "contractPhone"):
            v = self._booking_json_value(r, column)
            return v if v is not None else "CAST(NULL AS STRING)"
        if column == "psgName":
            given = self._booking_json_list(r, "psgName")
            family = f"coalesce({self._booking_json_list(r, 'psgFirName')}, CAST(array() AS ARRAY<STRING>))"
            return f"transform({given}, (g, i) -> concat(coalesce(get({family}, i), ''), g))"
        return self._booking_json_list(r, column)

    def booking_field(self, kind: str, column: str) -> Column:
        """One booking column as read by the XML or the JSON format of the matched rule."""
        leaf = self._booking_xml_leaf if kind == XML_BODY else self._booking_json_leaf
        if kind == XML_BODY:
            rules = [r for r in self.booking_rules if _flag(r, "is_text_xml") and _flag(r, "is_xml")]
        else:
            rules = [r for r in self.booking_rules if _flag(r, "is_json")]
        string_col = column in ("bookUserId", "bookUnUserId", "contractName", "contractPhone")
        default = "CAST(NULL AS STRING)" if string_col else _NULL_LIST
        return F.expr(self._case_rule(rules, lambda r: leaf(r, column), default))

    def booking_ok(self) -> Column:
        fmt = F.col("format")
        return (F.when(fmt.isin(FORM_JSON, JSON_BODY), F.col("json_doc").isNotNull())
                .when(fmt == XML_BODY, F.col("xml_doc").isNotNull()))

    def booking_raw(self) -> Column:
        """Booking fields as read (unhashed); NULL without a readable body."""
        fmt = F.col("format")
        cols = []
        for c in BOOKING_RAW_COLUMNS:
            cols.append(F.when(fmt == XML_BODY, self.booking_field(XML_BODY, c))
                        .when(fmt.isin(JSON_BODY, FORM_JSON), self.booking_field(JSON_BODY, c)).alias(c))
        return F.when(F.coalesce(self.booking_ok(), F.lit(False)), F.struct(*cols))

    def booking_payload(self) -> Column:
        """The booking payload struct with contact phone and document numbers hashed."""
        raw = F.col("booking_raw")
        flight = F.expr(self._case_rule(self.booking_rules, lambda r: sql.lit(r.flight_type), "NULL"))
        payload = F.struct(
            flight.cast("int").alias("flightType"),
            travel_code(F.col("travel_type")).cast("int").alias("travelType"),
            F.lit(None).cast("string").alias("bookTime"),
            raw["bookUserId"].alias("bookUserId"),
            raw["bookUnUserId"].alias("bookUnUserId"),
            F.lit(None).cast("string").alias("bookIp"),
            raw["psgName"].alias("psgName"),
            raw["psgType"].alias("psgType"),
            raw["idType"].alias("idType"),
            F.transform(raw["idCard"], md5_upper).alias("idCard"),
            raw["contractName"].alias("contractName"),
            md5_upper(raw["contractPhone"]).alias("contractPhone"),
            F.lit(None).cast("string").alias("bookAgent"),
            raw["depCity"].alias("depCity"),
            raw["arrCity"].alias("arrCity"),
            raw["flightDate"].alias("flightDate"),
            raw["flightNo"].alias("flightNo"),
            raw["cabin"].alias("cabin"),
        )
        return F.when(raw.isNotNull(), payload).cast(BOOKING_PAYLOAD)
