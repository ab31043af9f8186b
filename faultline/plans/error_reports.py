"""Reports over the raw error documents.

Every report parses the files once with a schema cut down to the fields it
reads (see :func:`faultline.schemas.prune`), so a two-field report never
materialises the other hundred fields of a 16 KB document.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructType, VariantType

from faultline.functions import json as J
from faultline.functions.text import message_template, url_path
from faultline.functions.timestamps import (
    instant_micros,
    is_valid_instant,
    local_date,
    utc_day,
    utc_hour_start,
)
from faultline.operators.aggregates import (
    distinct_values,
    frames_in,
    ip_summary,
    ranked_top,
    top_by_count,
)
from faultline.operators.documents import documents, json_files, parse_files
from faultline.schemas import ERROR_DOCUMENT, prune, struct_of
from faultline.sinks.files import export_csv, read_csv_report
from faultline.session import cut_lineage, scratch_path
from faultline.sources.tables import error_files

IP = "Request.IpAddress"


def error_documents(spark: SparkSession, root: str, *paths: str) -> DataFrame:
    """Documents of the lake's ``.json`` error files, parsed for the given field paths."""
    return documents(error_files(spark, root), prune(ERROR_DOCUMENT, paths))


def request_ips(spark: SparkSession, root: str) -> DataFrame:
    """Narrow table: ``source_file, doc_index, RequestIpAddress`` per document."""
    return error_documents(spark, root, IP).select(
        "source_file", "doc_index", F.col("doc.Request.IpAddress").alias("RequestIpAddress")
    )


IP_SUMMARY_SCHEMA = "RequestIpAddress STRING, IpCount BIGINT"


def ip_summary_report(spark: SparkSession, root: str, output: str | None = None) -> DataFrame:
    """Documents per request IP, most frequent first, exported as one CSV file.

    Returns the report as read back from the CSV file.
    """
    report = top_by_count(ip_summary(request_ips(spark, root)))
    output = output or scratch_path(spark, "ip-summary-csv")
    export_csv(report, output)
    return read_csv_report(spark, output, IP_SUMMARY_SCHEMA)


def top_ips(spark: SparkSession, root: str, n: int = 20) -> DataFrame:
    """The ``n`` request IPs with the most documents, ranked from 1."""
    return ranked_top(ip_summary(request_ips(spark, root)), n=n)


def distinct_ips(spark: SparkSession, root: str) -> DataFrame:
    """Each distinct request IP, null included when some document has none."""
    return distinct_values(request_ips(spark, root), "RequestIpAddress")


def ip_frame_counts(spark: SparkSession, root: str) -> DataFrame:
    """Stack frames per request IP, as the summary counts rows of the wide table.

    Summing trace lengths gives the same counts as exploding the frames, without
    materialising one row per frame.
    """
    docs = error_documents(spark, root, IP, "Error.StackTrace")
    per_ip = docs.groupBy(F.col("doc.Request.IpAddress").alias("RequestIpAddress")).agg(
        F.sum(frames_in(F.col("doc.Error.StackTrace"))).alias("IpCount")
    )
    return top_by_count(per_ip.where(F.col("IpCount") > 0))


def error_row_counts(spark: SparkSession, root: str) -> DataFrame:
    """``.json`` files, narrow-table rows (documents) and wide-table rows (frames)."""
    parsed = parse_files(json_files(error_files(spark, root)), prune(ERROR_DOCUMENT, ["Error.StackTrace"]))
    return parsed.agg(
        F.count(F.lit(1)).alias("json_files"),
        F.sum(F.size("docs")).cast("long").alias("narrow_rows"),
        F.coalesce(
            F.sum(F.aggregate("docs", F.lit(0).cast("long"), lambda acc, d: acc + frames_in(d["Error"]["StackTrace"]))),
            F.lit(0).cast("long"),
        ).alias("wide_rows"),
    ).select(
        "json_files",
        F.coalesce("narrow_rows", F.lit(0).cast("long")).alias("narrow_rows"),
        "wide_rows",
    )


def _dated(docs: DataFrame) -> DataFrame:
    """Documents with a valid OccurredOn, with its local ``date`` and UTC ``micros``."""
    occurred = F.col("doc.OccurredOn")
    return docs.where(is_valid_instant(occurred)).withColumn("date", F.to_date(F.substring(occurred, 1, 10))).withColumn(
        "micros", instant_micros(occurred)
    )


def ip_daily_counts(spark: SparkSession, root: str) -> DataFrame:
    """Documents per request IP and incident day (valid OccurredOn only)."""
    docs = _dated(error_documents(spark, root, IP, "OccurredOn"))
    return docs.groupBy(F.col("doc.Request.IpAddress").alias("RequestIpAddress"), "date").agg(
        F.count(F.lit(1)).alias("error_count")
    )


def ip_first_last_seen(spark: SparkSession, root: str) -> DataFrame:
    """First and last UTC error time, documents and active days per request IP."""
    docs = _dated(error_documents(spark, root, IP, "OccurredOn"))
    return docs.groupBy(F.col("doc.Request.IpAddress").alias("RequestIpAddress")).agg(
        F.timestamp_micros(F.min("micros")).alias("first_seen"),
        F.timestamp_micros(F.max("micros")).alias("last_seen"),
        F.count(F.lit(1)).alias("documents"),
        F.countDistinct("date").alias("active_days"),
    )


def error_class_daily_counts(spark: SparkSession, root: str) -> DataFrame:
    """Documents per outer exception class and incident day."""
    docs = _dated(error_documents(spark, root, "Error.ClassName", "OccurredOn"))
    return docs.groupBy(F.col("doc.Error.ClassName").alias("error_class"), "date").agg(
        F.count(F.lit(1)).alias("error_count")
    )


def hourly_error_counts(spark: SparkSession, root: str) -> DataFrame:
    """Documents and distinct client IPs per UTC hour of occurrence."""
    docs = _dated(error_documents(spark, root, IP, "OccurredOn"))
    return docs.groupBy(utc_hour_start(F.col("micros")).alias("hour_start")).agg(
        F.count(F.lit(1)).alias("documents"),
        F.countDistinct("doc.Request.IpAddress").alias("distinct_ips"),
    )


def stack_location_counts(spark: SparkSession, root: str) -> DataFrame:
    """Frames and distinct documents per code location of the outer stack traces.

    Each document's locations are de-duplicated inside the document (array
    functions, no shuffle), carrying their frame count; one partially
    aggregated shuffle per location then sums frames and counts documents.
    """
    docs = error_documents(spark, root, "Error.StackTrace")
    locations = F.transform(
        "doc.Error.StackTrace",
        lambda f: F.struct(f["ClassName"].alias("ClassName"), f["MethodName"].alias("MethodName"), f["FileName"].alias("FileName")),
    )
    per_doc = docs.select(locations.alias("locs")).select(
        F.explode(
            F.transform(
                F.array_distinct("locs"),
                lambda loc: F.struct(loc.alias("loc"), F.size(F.filter("locs", lambda x: x.eqNullSafe(loc))).alias("n")),
            )
        ).alias("e")
    )
    return per_doc.groupBy(
        F.col("e.loc.ClassName").alias("ClassName"),
        F.col("e.loc.MethodName").alias("MethodName"),
        F.col("e.loc.FileName").alias("FileName"),
    ).agg(F.sum("e.n").cast("long").alias("frames"), F.count(F.lit(1)).alias("documents"))


def machine_error_counts(spark: SparkSession, root: str) -> DataFrame:
    """Documents, distinct client IPs and first/last incident day per machine."""
    docs = error_documents(spark, root, "MachineName", IP, "OccurredOn")
    return docs.groupBy(F.col("doc.MachineName").alias("machine")).agg(
        F.count(F.lit(1)).alias("documents"),
        F.countDistinct("doc.Request.IpAddress").alias("distinct_ips"),
        F.min(local_date(F.col("doc.OccurredOn"))).alias("first_date"),
        F.max(local_date(F.col("doc.OccurredOn"))).alias("last_date"),
    )


def url_path_counts(spark: SparkSession, root: str) -> DataFrame:
    """Documents per host and request path (query string cut), with the HTTP methods seen."""
    docs = error_documents(spark, root, "Request.HostName", "Request.Url", "Request.HttpMethod")
    return docs.groupBy(
        F.col("doc.Request.HostName").alias("host"), url_path(F.col("doc.Request.Url")).alias("path")
    ).agg(
        F.count(F.lit(1)).alias("documents"),
        F.sort_array(F.collect_set("doc.Request.HttpMethod")).alias("methods"),
    )


# Headers narrowed to the one key read: struct fields match JSON keys exactly,
# so "user-agent" or "USER-AGENT" are not read.
USER_AGENT_FIELDS = struct_of(
    Request=struct_of(IpAddress=StringType(), Headers=struct_of(**{"User-Agent": StringType()}))
)


def user_agent_counts(spark: SparkSession, root: str) -> DataFrame:
    """Documents and distinct client IPs per ``User-Agent`` header value (exact key spelling)."""
    docs = documents(error_files(spark, root), USER_AGENT_FIELDS)
    return docs.groupBy(F.col("doc.Request.Headers").getField("User-Agent").alias("user_agent")).agg(
        F.count(F.lit(1)).alias("documents"),
        F.countDistinct("doc.Request.IpAddress").alias("distinct_ips"),
    )


def message_template_counts(spark: SparkSession, root: str) -> DataFrame:
    """Documents per message template (identifiers and numbers masked), with an example file."""
    docs = error_documents(spark, root, "Error.Message")
    return docs.groupBy(message_template(F.col("doc.Error.Message")).alias("template")).agg(
        F.count(F.lit(1)).alias("documents"), F.min("source_file").alias("example_file")
    )


def cause_chain(levels: int) -> StructType:
    """``Error`` read as a chain of ``levels`` nested InnerError structs.

    One parse of the document unrolls the chain; the last level keeps its
    InnerError as JSON text, which tells whether the chain goes deeper.
    A non-object InnerError (text, array) parses as null and ends the chain.
    """
    inner: StructType | StringType = StringType()
    for _ in range(levels + 1):
        inner = struct_of(ClassName=StringType(), InnerError=inner)
    return struct_of(Error=inner)


def _follow(error: Column, levels: int, above: Column) -> list[Column]:
    """Root class, depth and unread rest of a chain that starts ``above`` levels down."""
    chain = [error]
    for _ in range(levels):
        chain.append(chain[-1].getField("InnerError"))
    depth = above
    for step in chain[1:]:
        depth = depth + step.isNotNull().cast("int")
    root_class = F.when(F.lit(False), F.lit(None).cast("string"))
    for step in reversed(chain):
        root_class = root_class.when(step.isNotNull(), step.getField("ClassName"))
    rest = chain[-1].getField("InnerError")
    return [root_class.alias("root_class"), depth.alias("depth"), F.when(J.first_char(rest) == "{", rest).alias("rest")]


def root_causes(files: DataFrame, levels: int = 8) -> DataFrame:
    """Per document: outer class, innermost-cause class and chain depth.

    Chains are unrolled ``levels`` deep in one parse of the files; of deeper ones only the
    rest is parsed on, so the result is exact for chains of any length.
    """
    schema = cause_chain(levels)
    docs = documents(files, schema).where(F.col("doc.Error").isNotNull())
    outer = F.col("doc.Error.ClassName").alias("outer_class")
    step = cut_lineage(docs.select(outer, *_follow(F.col("doc.Error"), levels, F.lit(0))))
    found = step.where("rest is null")
    while (deeper := step.where("rest is not null")).take(1):
        inner = deeper.select("outer_class", "depth", F.from_json("rest", schema["Error"].dataType, J.STRICT).alias("error"))
        step = cut_lineage(inner.select("outer_class", *_follow(F.col("error"), levels, F.col("depth") + 1)))
        found = found.unionByName(step.where("rest is null"))
    return found.drop("rest")


def root_cause_classes(spark: SparkSession, root: str, levels: int = 8) -> DataFrame:
    """Documents, deepest chain and distinct outer classes per innermost-cause class."""
    causes = root_causes(error_files(spark, root), levels)
    return causes.groupBy("root_class").agg(
        F.count(F.lit(1)).alias("documents"),
        F.max("depth").cast("int").alias("max_depth"),
        F.countDistinct("outer_class").alias("outer_classes"),
    )


def approx_distinct_ips_per_day(spark: SparkSession, root: str, rsd: float = 0.01) -> DataFrame:
    """Exact documents and HyperLogLog++ distinct-IP estimates per incident day."""
    docs = _dated(error_documents(spark, root, IP, "OccurredOn"))
    return docs.groupBy("date").agg(
        F.count(F.lit(1)).alias("documents"),
        F.approx_count_distinct("doc.Request.IpAddress", rsd).cast("double").alias("est_distinct_ips"),
    )


def approx_file_size_quantiles(spark: SparkSession, root: str, accuracy: int = 10_000) -> DataFrame:
    """Median, p90 and p99 file size per UTC landing day (Greenwald-Khanna sketches)."""
    files = json_files(error_files(spark, root))
    q = F.percentile_approx("size_bytes", [0.5, 0.9, 0.99], accuracy)
    return (
        files.groupBy(utc_day(F.col("modified_at")).alias("day"))
        .agg(F.count(F.lit(1)).alias("files"), q.alias("q"))
        .select("day", "files", *[F.col("q")[i].cast("long").alias(n) for i, n in enumerate(["p50", "p90", "p99"])])
    )


def approx_ip_counts(spark: SparkSession, root: str, share: float = 0.01) -> DataFrame:
    """Request IPs holding at least ``share`` of all documents, with their counts.

    Counts come from a partially aggregated group-by, so they are exact (an
    estimate with zero error).  The total is summed from the same grouped
    counts (null group included), so the documents are parsed once.
    """
    counts = request_ips(spark, root).groupBy("RequestIpAddress").agg(F.count(F.lit(1)).alias("c"))
    total = counts.agg(F.sum("c").alias("n"))
    return (
        counts.where(F.col("RequestIpAddress").isNotNull())
        .crossJoin(F.broadcast(total))
        .where(F.col("c") >= F.col("n") * share)
        .select("RequestIpAddress", F.col("c").cast("double").alias("est_count"))
    )


def late_arriving_files(spark: SparkSession, root: str, max_lag_hours: float = 24.0) -> DataFrame:
    """Object files that landed more than ``max_lag_hours`` after the error, or before it."""
    parsed = parse_files(json_files(error_files(spark, root)), prune(ERROR_DOCUMENT, ["OccurredOn"]), keep=("modified_at",))
    occurred = F.get(F.col("docs"), 0)["OccurredOn"]
    rows = parsed.where((F.col("kind") == J.OBJECT) & is_valid_instant(occurred)).select(
        "file_path", "modified_at", instant_micros(occurred).alias("micros")
    )
    lag = (F.unix_micros("modified_at") - F.col("micros")) / F.lit(3_600_000_000)
    out = rows.select(
        "file_path",
        F.timestamp_micros("micros").alias("occurred_at"),
        "modified_at",
        lag.cast("double").alias("lag_hours"),
    )
    kind = F.when(F.col("lag_hours") > max_lag_hours, "late").when(F.col("lag_hours") < 0, "early")
    return out.withColumn("kind", kind).where(F.col("kind").isNotNull())


def duplicate_error_files(spark: SparkSession, root: str) -> DataFrame:
    """Groups of non-empty ``.json`` files whose content is identical.

    Files are grouped by SHA-256 digest and byte length of the content, so only
    the digest (not the text) crosses the shuffle.
    """
    files = json_files(error_files(spark, root)).where(F.length("content") > 0)
    keyed = files.select("file_path", F.sha2("content", 256).alias("digest"), F.octet_length("content").alias("bytes"))
    return (
        keyed.groupBy("digest", "bytes")
        .agg(F.count(F.lit(1)).alias("file_count"), F.sort_array(F.collect_list("file_path")).alias("paths"))
        .where(F.col("file_count") >= 2)
        .select(F.col("paths")[0].alias("first_path"), "file_count", "paths")
    )


NULL_RATE_FIELDS = (
    "Request.IpAddress",
    "Request.QueryString.lac",
    "UserCustomData.tableName",
    "OccurredOn",
    "Error.ClassName",
    "Error.StackTrace",
    "MachineName",
    "User.Identifier",
)

# Every profiled field keeps its JSON type, so an empty array can be told apart from
# the text "[]", and both from a missing value.
_PROFILE = struct_of(
    Request=struct_of(IpAddress=VariantType(), QueryString=struct_of(lac=VariantType())),
    UserCustomData=struct_of(tableName=VariantType()),
    OccurredOn=VariantType(),
    Error=struct_of(ClassName=VariantType(), StackTrace=VariantType()),
    MachineName=VariantType(),
    User=struct_of(Identifier=VariantType()),
)


def field_null_rates(spark: SparkSession, root: str) -> DataFrame:
    """Per key field: documents, missing (absent or null on the path) and empty values."""
    docs = documents(error_files(spark, root), _PROFILE)
    aggs = []
    for field in NULL_RATE_FIELDS:
        value = F.col("doc." + field)
        aggs.append(F.count_if(value.isNull() | F.is_variant_null(value)).alias(f"m_{field}"))
        aggs.append(F.count_if(F.to_json(value).isin('""', "[]", "{}")).alias(f"e_{field}"))
    wide = docs.agg(F.count(F.lit(1)).alias("documents"), *aggs)
    rows = F.array(
        *[
            F.struct(F.lit(field).alias("field"), F.col(f"`m_{field}`").alias("missing"), F.col(f"`e_{field}`").alias("empty"))
            for field in NULL_RATE_FIELDS
        ]
    )
    return wide.select("documents", F.inline(rows)).select(
        "field", "documents", F.col("missing").cast("long"), F.col("empty").cast("long")
    )


# Reference SQL (DuckDB) over the lake tables registered as views by name.
# ERROR_DOCUMENTS_CTE: one row per document - objects, and the object elements
# of top-level arrays - of the ``.json`` files.
ERROR_DOCUMENTS_CTE = """
WITH files AS (
    SELECT file_path, content, CASE WHEN json_valid(content) THEN json_type(content) END AS kind
    FROM error_files
    WHERE suffix(file_path, '.json') AND length(trim(content, ' ' || chr(9) || chr(10) || chr(13))) > 0
),
elements AS (
    SELECT file_path, unnest(json_extract(content, '$[*]')) AS doc FROM files WHERE kind = 'ARRAY'
),
docs AS (
    SELECT file_path AS source_file, CAST(content AS JSON) AS doc FROM files WHERE kind = 'OBJECT'
    UNION ALL
    SELECT file_path, doc FROM elements WHERE json_type(doc) = 'OBJECT'
)
"""

# Valid ISO-8601 occurrence time ``o``, as a DuckDB condition for the SQL below.
VALID_INSTANT_SQL = """(
    regexp_full_match(o, '\\d{4}-\\d{2}-\\d{2}T\\d{2}:\\d{2}:\\d{2}(\\.\\d+)?(Z|[+-]\\d{2}:\\d{2})')
    AND try_strptime(substr(o, 1, 19), '%Y-%m-%dT%H:%M:%S') IS NOT NULL
    AND (right(o, 1) = 'Z' OR (try_cast(substr(o, length(o) - 4, 2) AS INT) <= 23
                                AND try_cast(right(o, 2) AS INT) <= 59))
)"""

IP_SUMMARY_SQL = ERROR_DOCUMENTS_CTE + """
SELECT json_extract_string(doc, '$.Request.IpAddress') AS RequestIpAddress, count(*) AS IpCount
FROM docs GROUP BY 1 ORDER BY IpCount DESC, RequestIpAddress ASC NULLS LAST
"""

TOP_IPS_SQL = ERROR_DOCUMENTS_CTE + """
SELECT CAST(row_number() OVER (ORDER BY IpCount DESC, RequestIpAddress ASC NULLS LAST) AS INT) AS rank,
       RequestIpAddress, IpCount
FROM (SELECT json_extract_string(doc, '$.Request.IpAddress') AS RequestIpAddress, count(*) AS IpCount
      FROM docs GROUP BY 1)
ORDER BY rank LIMIT 20
"""

DISTINCT_IPS_SQL = ERROR_DOCUMENTS_CTE + """
SELECT DISTINCT json_extract_string(doc, '$.Request.IpAddress') AS RequestIpAddress FROM docs
"""

IP_FRAME_COUNTS_SQL = ERROR_DOCUMENTS_CTE + """
SELECT RequestIpAddress, IpCount FROM (
    SELECT json_extract_string(doc, '$.Request.IpAddress') AS RequestIpAddress,
           sum(CASE WHEN json_type(doc, '$.Error.StackTrace') = 'ARRAY'
                    THEN json_array_length(doc, '$.Error.StackTrace') ELSE 0 END) AS IpCount
    FROM docs GROUP BY 1)
WHERE IpCount > 0
ORDER BY IpCount DESC, RequestIpAddress ASC NULLS LAST
"""

ERROR_ROW_COUNTS_SQL = ERROR_DOCUMENTS_CTE + """
SELECT (SELECT count(*) FROM error_files WHERE suffix(file_path, '.json')) AS json_files,
       (SELECT count(*) FROM docs) AS narrow_rows,
       (SELECT coalesce(sum(CASE WHEN json_type(doc, '$.Error.StackTrace') = 'ARRAY'
                                 THEN json_array_length(doc, '$.Error.StackTrace') ELSE 0 END), 0) FROM docs) AS wide_rows
"""

DATED_DOCUMENTS_CTE = ERROR_DOCUMENTS_CTE + """,
timed AS (SELECT source_file, doc, json_extract_string(doc, '$.OccurredOn') AS o FROM docs),
dated AS (SELECT source_file, doc, o, CAST(substr(o, 1, 10) AS DATE) AS date FROM timed WHERE """ + VALID_INSTANT_SQL + """)
"""

IP_DAILY_COUNTS_SQL = DATED_DOCUMENTS_CTE + """
SELECT json_extract_string(doc, '$.Request.IpAddress') AS RequestIpAddress, date, count(*) AS error_count
FROM dated GROUP BY 1, 2
"""

ERROR_CLASS_DAILY_COUNTS_SQL = DATED_DOCUMENTS_CTE + """
SELECT json_extract_string(doc, '$.Error.ClassName') AS error_class, date, count(*) AS error_count
FROM dated GROUP BY 1, 2
"""

MACHINE_ERROR_COUNTS_SQL = ERROR_DOCUMENTS_CTE + """,
timed AS (SELECT doc, json_extract_string(doc, '$.OccurredOn') AS o FROM docs)
SELECT json_extract_string(doc, '$.MachineName') AS machine,
       count(*) AS documents,
       count(DISTINCT json_extract_string(doc, '$.Request.IpAddress')) AS distinct_ips,
       min(CASE WHEN """ + VALID_INSTANT_SQL + """ THEN CAST(substr(o, 1, 10) AS DATE) END) AS first_date,
       max(CASE WHEN """ + VALID_INSTANT_SQL + """ THEN CAST(substr(o, 1, 10) AS DATE) END) AS last_date
FROM timed GROUP BY 1
"""

USER_AGENT_COUNTS_SQL = ERROR_DOCUMENTS_CTE + """
SELECT CASE WHEN json_type(doc, '$.Request.Headers') = 'OBJECT'
            THEN json_extract_string(doc, '$.Request.Headers."User-Agent"') END AS user_agent,
       count(*) AS documents,
       count(DISTINCT json_extract_string(doc, '$.Request.IpAddress')) AS distinct_ips
FROM docs GROUP BY 1
"""

DUPLICATE_ERROR_FILES_SQL = """
SELECT min(file_path) AS first_path, count(*) AS file_count, list_sort(list(file_path)) AS paths
FROM error_files
WHERE suffix(file_path, '.json') AND length(content) > 0
GROUP BY content HAVING count(*) >= 2
"""
