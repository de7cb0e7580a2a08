"""Decode the exchange's JSON API responses.

A page's body is `{block: {"columns": [names], "data": [[values], ...]}}`. Rows have mixed types, so
`from_json` can only read their values as strings, making 12 and "12" indistinguishable. Every JSON
string is therefore prefixed with a tag character before the body is parsed. This allows strict
type checking without leaving the JVM.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from closebook.operators.frames import get_shuffle_partitions
from closebook.operators.loads import get_latest_load_times
from closebook.operators.lookup import Lookup
from closebook.sources.feeds import Feed, Field

_TAG = "~"
_JSON_STRING = r'"((?:[^"\\]++|\\.)*+)"'
_STRICT_JSON = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
_COLUMNS_FIELD_DDL = f"`{_TAG}columns`: array<string>"
_DATA_FIELD_DDL = f"`{_TAG}data`: array<array<string>>"


def parse_page_columns(pages: DataFrame, feed: Feed) -> DataFrame:
    """Return each page's load key and column `names` (null for invalid JSON or no column list)."""
    return _parse_blocks(pages, feed, _COLUMNS_FIELD_DDL).select(
        *feed.load_key, _column_names().alias("names")
    )


def missing_columns(feed: Feed) -> Column:
    """Return the expected columns that are missing from a page's `names`."""
    return F.array_except(F.lit(feed.source_names), "names")


def unknown_columns(feed: Feed) -> Column:
    """Return the columns in a page's `names` that the feed does not declare."""
    return F.array_except("names", F.lit(feed.source_names))


def decode_pages(pages: DataFrame, feed: Feed) -> DataFrame:
    """Decode pages into typed rows annotated with validation errors.

    Values are resolved by each page's own column names. Unknown columns and extra values are
    ignored, and missing ones become null. The output has the raw columns plus `fault`,
    `starts_page` and `is_row`, which is false for the placeholder record of an empty page.
    """
    cell_exprs = [
        f"get(_cells, {index}) AS {_cell_column_name(field)}"
        for index, field in enumerate(feed.fields)
    ]
    return (
        _parse_blocks(pages, feed, _COLUMNS_FIELD_DDL, _DATA_FIELD_DDL)
        .withColumns({"names": _column_names(), "data": F.col("_block")[f"{_TAG}data"]})
        .withColumns(
            {"_page_fault": _page_error(feed), "_positions": _field_positions(feed)}
        )
        .withColumn("data", _reorder_cells(feed))
        .selectExpr("*", "posexplode_outer(data) AS (_row_no, _cells)")
        .selectExpr("*", *cell_exprs)
        .selectExpr(
            "*",
            *(f"{_typed_value_sql(field)} AS {field.name}" for field in feed.fields),
        )
        .selectExpr(
            *feed.schema.names,
            f"coalesce(_page_fault, {_row_error_sql(feed)}) AS fault",
            "coalesce(_row_no, 0) = 0 AS starts_page",
            "_row_no IS NOT NULL AS is_row",
        )
    )


def validate_loads(decoded: DataFrame, feed: Feed) -> DataFrame:
    """Return one row per load with `pages`, `row_count` and the `failure` reason, if any.

    An error on any page fails the whole load and sets its `row_count` to null.
    """
    failure = F.min("fault")
    if feed.full_list:
        failure = F.coalesce(
            failure, F.when(F.sum("_rows") == 0, "the answer has no rows")
        )
    return (
        decoded.groupBy(*feed.load_key, "fault")
        .agg(
            F.count_if("starts_page").alias("_pages"),
            F.count_if("is_row").alias("_rows"),
        )
        .groupBy(*feed.load_key)
        .agg(
            F.sum("_pages").alias("pages"),
            F.when(failure.isNull(), F.sum("_rows")).alias("row_count"),
            failure.alias("failure"),
        )
    )


def accepted_rows(decoded: DataFrame, loads: DataFrame, feed: Feed) -> DataFrame:
    """Return the raw rows of the latest valid, non-empty load for each partition."""
    latest_loads = get_latest_load_times(loads.filter("row_count > 0"), feed.path)
    rows = decoded.filter("is_row").select(*feed.schema.names)
    return Lookup(latest_loads, feed.load_key).join(rows, "left_semi")


def _parse_blocks(pages: DataFrame, feed: Feed, *field_ddls: str) -> DataFrame:
    """Return each page's load key, `_is_json` flag and requested `_block` fields, if present."""
    # The parser ignores trailing content, so wrap the body in an array with a sentinel. The sentinel
    # comes second only if the body is exactly one JSON value, and a tagged body can't spoof it.
    tagged_body = F.regexp_replace("body", _JSON_STRING, f'"{_TAG}$1"')
    wrapped_body = F.concat(F.lit("["), tagged_body, F.lit(', {"end": true}]'))
    block = f"`{_TAG}{feed.block}`"
    schema = f"array<struct<{block}: struct<{', '.join(field_ddls)}>, end: boolean>>"
    return (
        # Bodies are highly compressible, so one file split can be too large for one task to parse.
        pages.repartition(get_shuffle_partitions(pages), "page_id")
        .select(
            *feed.load_key,
            F.from_json(wrapped_body, schema, _STRICT_JSON).alias("_parsed"),
        )
        .selectExpr("*", "get(_parsed, 1).end IS TRUE AS _is_json")
        .selectExpr("*", f"IF(_is_json, get(_parsed, 0).{block}, NULL) AS _block")
    )


def _column_names() -> Column:
    return F.expr(
        f"transform(_block.`{_TAG}columns`, name -> regexp_replace(name, '^{_TAG}', ''))"
    )


def _field_positions(feed: Feed) -> Column:
    """Return the index of each declared field in a page's `names`, or -1 if it is missing."""
    names = ", ".join(f"'{name}'" for name in feed.source_names)
    return F.expr(
        f"transform(array({names}), name -> int(array_position(names, name)) - 1)"
    )


def _reorder_cells(feed: Feed) -> Column:
    """Reorder the cells of each row in a page's `data` to match the feed's field order.

    Most pages are already in that order. Resolving the order per page also keeps the generated
    per-row code below the JVM's method size limit for JIT compilation.
    """
    reordered = "IF(cells IS NULL, NULL, transform(_positions, position -> get(cells, position)))"
    is_in_order = f"_positions = sequence(0, {len(feed.fields) - 1})"
    return F.expr(f"IF({is_in_order}, data, transform(data, cells -> {reordered}))")


def _page_error(feed: Feed) -> Column:
    error = F.when(~F.col("_is_json"), "a body is not a well-formed JSON answer").when(
        F.expr("names IS NULL OR data IS NULL"),
        f"a body has no {feed.block} block with JSON lists of columns and data",
    )
    if not feed.full_list:
        return error
    missing = missing_columns(feed)
    return error.when(
        F.size(missing) > 0,
        F.concat(F.lit("missing columns: "), F.array_join(missing, ", ")),
    )


def _cell_column_name(field: Field) -> str:
    return f"_cell_{field.name}"


def _typed_value_sql(field: Field) -> str:
    """Build SQL that casts a cell to the field's declared type, or null on a type mismatch."""
    cell = _cell_column_name(field)
    text = f"substr({cell}, 2)"
    number = f"try_cast({cell} AS double)"
    match field.type_name:
        case "string":
            return f"IF(startswith({cell}, '{_TAG}'), {text}, NULL)"
        case "date":
            is_iso = rf"{cell} RLIKE r'\A{_TAG}\d\d\d\d-\d\d-\d\d\z'"
            return f"IF({is_iso}, try_cast({text} AS date), NULL)"
        case "double":
            return number
        case integer_type:
            exact_integer = (
                f"IF({number} % 1 = 0 AND abs({number}) < pow(2, 53), {number}, NULL)"
            )
            return (
                f"coalesce(try_cast({cell} AS {integer_type}),"
                f" try_cast({exact_integer} AS {integer_type}))"
            )


def _is_missing_value_sql(field: Field) -> str:
    """Build a SQL predicate that checks whether the typed field is null or overflows a double."""
    if field.type_name == "double":
        return f"(abs({field.name}) < double('infinity')) IS NOT TRUE"
    return f"{field.name} IS NULL"


def _row_error_sql(feed: Feed) -> str:
    invalid_value_cases = " ".join(
        f"WHEN {_is_missing_value_sql(field)} AND {_cell_column_name(field)} IS NOT NULL"
        f" THEN 'a value of {field.source_name} is not a valid {field.type_name}'"
        for field in feed.fields
    )
    malformed_row_case = (
        "WHEN _row_no IS NOT NULL AND _cells IS NULL THEN 'a row is not a list'"
    )
    return f"CASE {malformed_row_case} {invalid_value_cases} END"
