"""Parse and validate landing records against a dataset's fixed schema.

Three encodings are understood:

* CSV: record 0 is a header; fields bind by position; quoted fields may hold
  commas, line breaks and doubled quotes.
* JSON lines: one object per record; fields bind by name.
* Column-oriented JSON: the whole file is one record mapping each column to
  an object from row index to value.

Every validator returns the typed columns of the dataset plus ``err_code``
(NULL when the row is accepted) and ``err_reason``.  The first error wins:
a wrong field count, else the leftmost field that fails its type or is a
missing key.  All checks are built-in expressions evaluated in whole-stage
code generation; JSON typing uses Spark's variant type so ``2.0``, ``1e2``
and ``"17"`` are told apart from the integer 17.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from coursetrack.functions.convert import millis_to_timestamp, to_date, to_epoch_timestamp, to_int, to_long
from coursetrack.functions.text import blank_to_null, clean_text, csv_fields, csv_unquote, cut_utf8
from coursetrack.schemas import (
    BAD_JSON, COLUMN_COUNT, DATE, DATASETS, ERROR_REASONS, INT, LONG, NULL_KEY, TEXT, TIMESTAMP,
    TYPE_ERROR, Dataset,
)

_INT_MIN, _INT_MAX = -(2**31), 2**31 - 1


def error_reason(code: Column) -> Column:
    """Name of an error code."""
    m = F.create_map(*[x for k, v in ERROR_REASONS.items() for x in (F.lit(k), F.lit(v))])
    return m[code]


def _convert_present(value: Column, kind: str) -> Column:
    """Typed value of text that is already NULL when blank."""
    if kind == LONG:
        return to_long(value)
    if kind == INT:
        return to_int(value)
    if kind == TIMESTAMP:
        return to_epoch_timestamp(value)
    if kind == DATE:
        return to_date(value)
    return cut_utf8(value)


def _convert_text(text: Column, kind: str) -> Column:
    return _convert_present(blank_to_null(text), kind)


def bind_texts(texts: Column | list[Column], n_fields: Column, spec: Dataset
               ) -> tuple[dict[str, Column], Column, dict[str, Column]]:
    """Typed values, first error code and per-column failure flags for field texts.

    ``texts`` is an array of unquoted field texts bound by position, or one
    text column per field; a field that is empty or white space counts as
    NULL.
    """
    values: dict[str, Column] = {}
    failed: dict[str, Column] = {}
    codes = [F.when(n_fields != len(spec.columns), F.lit(COLUMN_COUNT))]
    for i, (name, kind) in enumerate(spec.columns):
        text = texts[i] if isinstance(texts, list) else F.try_element_at(texts, F.lit(i + 1))
        present = blank_to_null(text).isNotNull()
        value = _convert_text(text, kind)
        bad = present & value.isNull()
        values[name] = value
        failed[name] = bad
        code = F.when(bad, F.lit(TYPE_ERROR[kind]))
        if name in spec.keys:
            code = code.when(~present, F.lit(NULL_KEY))
        codes.append(code)
    return values, F.coalesce(*codes), failed


def csv_texts(record: Column, separator: str = ",") -> tuple[Column, Column]:
    """Unquoted field texts of a CSV record and their count (-1 for broken quoting)."""
    raw = csv_fields(record, separator)
    texts = F.transform(raw, csv_unquote)
    return texts, F.coalesce(F.size(raw), F.lit(-1))


def validate_csv(records: DataFrame, spec: Dataset, separator: str = ",", header_records: int = 1) -> DataFrame:
    """Data records (those after the header) of CSV files of one dataset, typed and tagged.

    The work is staged as successive projections (field texts, cleaned
    texts, typed values, error code) so that every regular expression runs
    once per field; Spark keeps such projections apart instead of repeating
    the expensive expressions.
    """
    rows = records.where(F.col("record_no") >= header_records)
    texts, n = csv_texts(F.col("record"), separator)
    rows = rows.withColumns({"_texts": texts, "_n": n})
    rows = rows.withColumns({
        f"_c{i}": blank_to_null(F.try_element_at(F.col("_texts"), F.lit(i + 1)))
        for i in range(len(spec.columns))
    })
    rows = rows.withColumns({
        name: _convert_present(F.col(f"_c{i}"), kind) for i, (name, kind) in enumerate(spec.columns)
    })
    codes = [F.when(F.col("_n") != len(spec.columns), F.lit(COLUMN_COUNT))]
    failed = []
    for i, (name, kind) in enumerate(spec.columns):
        present = F.col(f"_c{i}").isNotNull()
        bad = present & F.col(name).isNull() if kind != TEXT else F.lit(False)
        code = F.when(bad, F.lit(TYPE_ERROR[kind]))
        if name in spec.keys:
            code = code.when(~present, F.lit(NULL_KEY))
        codes.append(code)
        failed.append(F.when(bad, F.lit(name)))
    failed_names = F.filter(F.array(*failed), lambda x: x.isNotNull())
    out = rows.withColumns({"err_code": F.coalesce(*codes), "_failed": failed_names})
    return out.withColumn("err_reason", error_reason(F.col("err_code"))).drop(
        *[f"_c{i}" for i in range(len(spec.columns))]
    )


def csv_error_codes(records: DataFrame, datasets: tuple[str, ...] | None = None) -> DataFrame:
    """First error code of every CSV data record of several datasets, in one pass.

    Each (position, type) check needed by any of the datasets is computed
    once as a column; the dataset of a record then picks its own checks, so
    one landing scan serves every dataset and the generated code stays small.
    """
    specs = [DATASETS[d] for d in (datasets or tuple(DATASETS))]
    rows = records.where(F.col("record_no") > 0)
    texts, n = csv_texts(F.col("record"))
    rows = rows.withColumns({"_texts": texts, "_n": n})
    width = max(len(s.columns) for s in specs)
    present = {}
    for i in range(width):
        text = F.try_element_at(F.col("_texts"), F.lit(i + 1))
        present[f"_p{i}"] = blank_to_null(text).isNotNull()
    rows = rows.withColumns(present)
    checks = {}
    for spec in specs:
        for i, (_, kind) in enumerate(spec.columns):
            if kind != TEXT and f"_b{i}{kind}" not in checks:
                text = F.try_element_at(F.col("_texts"), F.lit(i + 1))
                checks[f"_b{i}{kind}"] = F.col(f"_p{i}") & _convert_text(text, kind).isNull()
    rows = rows.withColumns(checks)
    code = None
    for spec in specs:
        parts = [F.when(F.col("_n") != len(spec.columns), F.lit(COLUMN_COUNT))]
        for i, (name, kind) in enumerate(spec.columns):
            c = F.when(F.col(f"_b{i}{kind}"), F.lit(TYPE_ERROR[kind])) if kind != TEXT else None
            if name in spec.keys:
                c = (c.when(~F.col(f"_p{i}"), F.lit(NULL_KEY)) if c is not None
                     else F.when(~F.col(f"_p{i}"), F.lit(NULL_KEY)))
            if c is not None:
                parts.append(c)
        one = F.coalesce(*parts)
        code = (F.when(F.col("dataset") == spec.name, one) if code is None
                else code.when(F.col("dataset") == spec.name, one))
    return rows.withColumn("err_code", code).drop("_texts", "_n", *present, *checks)


def _variant_field(v: Column, name: str) -> Column:
    return F.try_variant_get(v, f"$.{name}", "variant")


def _json_value(t: Column, s: Column, kind: str) -> tuple[Column, Column]:
    """(value, bad) for a JSON value given its variant type name and text."""
    absent = t.isNull() | (t == "VOID")
    if kind in (LONG, INT, TIMESTAMP):
        is_int = t == "BIGINT"
        n = F.when(is_int, s.try_cast("bigint"))
        if kind == LONG:
            value = n
        elif kind == INT:
            value = F.when(n.between(_INT_MIN, _INT_MAX), n.cast("int"))
        else:
            value = millis_to_timestamp(n)
    elif kind == DATE:
        value = F.when(t == "STRING", to_date(s))
    else:
        value = F.when(t == "STRING", clean_text(s))
    bad = ~absent & value.isNull()
    if kind == TEXT:
        bad = ~absent & (t != "STRING")
    return value, bad


def _bind_json(types: dict[str, Column], texts: dict[str, Column], spec: Dataset,
               is_object: Column) -> tuple[dict[str, Column], Column]:
    values: dict[str, Column] = {}
    codes = [F.when(~is_object, F.lit(BAD_JSON))]
    for name, kind in spec.columns:
        value, bad = _json_value(types[name], texts[name], kind)
        values[name] = value
        code = F.when(bad, F.lit(TYPE_ERROR[kind]))
        if name in spec.keys:
            code = code.when(value.isNull(), F.lit(NULL_KEY))
        codes.append(code)
    return values, F.coalesce(*codes)


def validate_json_lines(records: DataFrame, spec: Dataset) -> DataFrame:
    """Records of JSON-lines files, one object per record, typed and tagged."""
    rows = records.withColumn("_v", F.try_parse_json(F.col("record")))
    is_object = F.coalesce(F.schema_of_variant(F.col("_v")).startswith("OBJECT<"), F.lit(False))
    types, texts = {}, {}
    for name, _ in spec.columns:
        sub = _variant_field(F.col("_v"), name)
        types[name] = F.schema_of_variant(sub)
        texts[name] = F.try_variant_get(sub, "$", "string")
    values, code = _bind_json(types, texts, spec, is_object)
    field_texts = {f"_t_{n}": texts[n] for n, _ in spec.columns}
    return rows.withColumns({**values, **field_texts, "err_code": code}).withColumn(
        "err_reason", error_reason(F.col("err_code"))
    ).drop("_v")


def columnar_cells(records: DataFrame) -> DataFrame:
    """One row per (file, column, row index) cell of column-oriented JSON documents.

    Documents that do not parse as an object of objects give no cells.
    """
    doc = F.from_json(F.col("record"), "map<string, map<string, variant>>")
    cols = records.select("*", F.explode(doc).alias("_column", "_cells"))
    cells = cols.select("*", F.explode("_cells").alias("_index", "_value")).drop("_cells")
    return cells.withColumns({
        "_type": F.schema_of_variant(F.col("_value")),
        "_text": F.try_variant_get(F.col("_value"), "$", "string"),
    }).drop("_value")


def validate_json_columnar(records: DataFrame, spec: Dataset) -> DataFrame:
    """Rows of column-oriented JSON documents, typed and tagged, with ``row_index``.

    Cells are regrouped into rows by (file, row index); each group holds one
    cell per column, so no group is ever large.
    """
    cells = columnar_cells(records)
    keep = [c for c in records.columns if c not in ("record", "record_no")]
    aggs = []
    for name, _ in spec.columns:
        aggs.append(F.max(F.when(F.col("_column") == name, F.col("_type"))).alias(f"_t_{name}"))
        aggs.append(F.max(F.when(F.col("_column") == name, F.col("_text"))).alias(f"_s_{name}"))
    rows = cells.groupBy(*keep, "_index").agg(*aggs)
    index = F.when(F.col("_index").rlike(r"\A[0-9]+\z"), F.col("_index").try_cast("bigint"))
    types = {n: F.col(f"_t_{n}") for n, _ in spec.columns}
    texts = {n: F.col(f"_s_{n}") for n, _ in spec.columns}
    values, code = _bind_json(types, texts, spec, index.isNotNull())
    out = rows.withColumns({**values, "row_index": index, "err_code": code})
    out = out.withColumn("err_reason", error_reason(F.col("err_code"))).drop(
        "_index", *[f"_t_{n}" for n, _ in spec.columns]
    )
    return out.withColumnsRenamed({f"_s_{n}": f"_t_{n}" for n, _ in spec.columns})


def columnar_row_counts(records: DataFrame) -> DataFrame:
    """Number of row indexes per column-oriented document (0 when it does not parse)."""
    cells = columnar_cells(records)
    keep = [c for c in records.columns if c not in ("record", "record_no")]
    per_file = cells.groupBy(*keep).agg(F.count_distinct("_index").alias("records"))
    return records.select(*keep).join(per_file, keep, "left").fillna(0, ["records"])


def validate_any(records: DataFrame, datasets: tuple[str, ...],
                 json_datasets: list[str] | None = None) -> DataFrame:
    """(dataset, degree, period, file_path, record position, err_code) for every data record.

    Latest-upload records of all ``datasets`` are validated in three passes,
    one per encoding: CSV for every dataset at once, JSON lines, and
    column-oriented JSON for project feedback.  ``json_datasets`` names the
    datasets that have JSON files at all, so no pass is planned for the rest.
    """
    meta = ["dataset", "degree", "period", "file_path", "arrived_at"]
    scoped = records.where(F.col("dataset").isin(list(datasets)))
    csv = csv_error_codes(scoped.where(F.col("format") == "csv"), datasets).select(
        *meta, F.col("record_no").alias("position"), "err_code"
    )
    parts = [csv]
    json = scoped.where(F.col("format") == "json")
    for name in (datasets if json_datasets is None else json_datasets):
        spec = DATASETS[name]
        mine = json.where(F.col("dataset") == name)
        if name == "project_feedback":
            part = validate_json_columnar(mine, spec).select(*meta, F.col("row_index").alias("position"), "err_code")
        else:
            part = validate_json_lines(mine, spec).select(*meta, F.col("record_no").alias("position"), "err_code")
        parts.append(part)
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def validate_csv_wide(records: DataFrame, datasets: tuple[str, ...]) -> DataFrame:
    """CSV data records of several datasets validated in one pass, in a wide layout.

    Every column of any of the datasets becomes a column (NULL where the
    record's dataset lacks it); ``_t_<column>`` holds the field text as
    written.  Each (position, type) conversion is computed once as a staged
    column and the record's dataset picks the ones it needs, which keeps the
    generated code small however many datasets share the pass.
    """
    specs = [DATASETS[d] for d in datasets]
    rows = records.where(F.col("record_no") > 0)
    texts, n = csv_texts(F.col("record"))
    rows = rows.withColumns({"_texts": texts, "_n": n})
    width = max(len(s.columns) for s in specs)
    raw = {i: F.try_element_at(F.col("_texts"), F.lit(i + 1)) for i in range(width)}
    rows = rows.withColumns({f"_r{i}": raw[i] for i in range(width)})
    rows = rows.withColumns({f"_c{i}": blank_to_null(F.col(f"_r{i}")) for i in range(width)})
    staged = {}
    for spec in specs:
        for i, (_, kind) in enumerate(spec.columns):
            staged.setdefault(f"_v{i}{kind}", _convert_present(F.col(f"_c{i}"), kind))
    rows = rows.withColumns(staged)
    ds = F.col("dataset")
    values: dict[str, Column] = {}
    field_texts: dict[str, Column] = {}
    for spec in specs:
        for i, (name, kind) in enumerate(spec.columns):
            v, t = F.col(f"_v{i}{kind}"), F.when(F.col(f"_r{i}") != "", F.col(f"_r{i}"))
            values[name] = values[name].when(ds == spec.name, v) if name in values else F.when(ds == spec.name, v)
            key = f"_t_{name}"
            field_texts[key] = (field_texts[key].when(ds == spec.name, t) if key in field_texts
                                else F.when(ds == spec.name, t))
    code = None
    for spec in specs:
        parts = [F.when(F.col("_n") != len(spec.columns), F.lit(COLUMN_COUNT))]
        for i, (name, kind) in enumerate(spec.columns):
            present = F.col(f"_c{i}").isNotNull()
            c = F.when(present & F.col(f"_v{i}{kind}").isNull(), F.lit(TYPE_ERROR[kind])) if kind != TEXT else None
            if name in spec.keys:
                c = c.when(~present, F.lit(NULL_KEY)) if c is not None else F.when(~present, F.lit(NULL_KEY))
            if c is not None:
                parts.append(c)
        one = F.coalesce(*parts)
        code = F.when(ds == spec.name, one) if code is None else code.when(ds == spec.name, one)
    out = rows.withColumns({**values, **field_texts, "err_code": code})
    helper = ["_texts", "_n", *[f"_r{i}" for i in range(width)], *[f"_c{i}" for i in range(width)], *staged]
    return out.withColumn("err_reason", error_reason(F.col("err_code"))).drop(*helper)
