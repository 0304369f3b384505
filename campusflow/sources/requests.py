"""Raw API request log: route kinds and typed body fields.

Bodies are JSON text as sent. A body is usable only when it parses as a JSON object; other
bodies (truncated text, arrays, scalars) are kept and flagged, never fail the job. Body fields
follow one rule everywhere: a JSON string as is, another scalar as its JSON text, a missing key or
JSON null as null.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from campusflow.sources.tables import scan_table

# Route kinds by (method, path). Paths ending in an id are matched by pattern below.
ROUTES = [
    ("POST", "/api/login", "login"),
    ("POST", "/api/course-selection", "enrol"),
    ("DELETE", "/api/course-withdrawal", "withdraw"),
    ("POST", "/api/teacher/grades", "grades"),
    ("POST", "/api/teacher/calculate-grades", "calculate"),
    ("POST", "/api/admin/assign-course", "assign"),
    ("DELETE", "/api/admin/remove-course", "remove"),
    ("POST", "/api/admin/semesters", "create_semester"),
    ("PUT", "/api/admin/semesters/current", "set_current"),
    ("POST", "/api/admin/courses", "add_course"),
    ("POST", "/api/admin/users", "create_user"),
]
# Only standard JSON counts.
STRICT = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
DELETE_COURSE_PATH = r"^/api/admin/courses/(.+)$"
DELETE_USER_PATH = r"^/api/admin/users/(.+)$"


def request_kind(method="method", path="path") -> Column:
    m, p = F.col(method), F.col(path)
    expr = None
    for verb, route, kind in ROUTES:
        cond = (m == verb) & (p == route)
        expr = F.when(cond, kind) if expr is None else expr.when(cond, kind)
    expr = expr.when((m == "DELETE") & p.rlike(DELETE_COURSE_PATH), "delete_course")
    expr = expr.when((m == "DELETE") & p.rlike(DELETE_USER_PATH), "delete_user")
    return expr.otherwise("other")


def body_ok(body="body") -> Column:
    """True when the whole body is one JSON object.

    The JSON parser ignores text after the first value, so the body is parsed as the first of two
    array elements; the second, the body's hash, is only found when nothing else stands between.
    """
    b = F.col(body) if isinstance(body, str) else body
    mark = F.xxhash64(b).cast("string")
    pair = F.from_json(F.concat(F.lit("["), b, F.lit(","), mark, F.lit("]")), "array<string>",
                       STRICT)
    return F.coalesce(b.rlike(r"^[ \t\r\n]*\{") & (F.size(pair) == 2) & (F.get(pair, F.lit(1)) == mark),
                      F.lit(False))


def json_field(name: str, body="body", kind: str = "string") -> Column:
    """One top-level field of a JSON object text by the field rule; the last one if the object
    repeats the key. Null if the value is not of the asked ``kind``."""
    return F.from_json(body, f"{name} {kind}", STRICT)[name]


def grade_array(body="body") -> Column:
    """The elements of the array ``grades`` of a usable body as JSON texts; null when missing or not
    an array."""
    return F.when(body_ok(body), json_field("grades", body, "array<string>"))


def has_key(name: str, obj) -> Column:
    """Whether the JSON object text ``obj`` has the key ``name`` at all (even with null)."""
    o = F.col(obj) if isinstance(obj, str) else obj
    return F.coalesce(F.array_contains(F.json_object_keys(o), F.lit(name)), F.lit(False))


def read_requests(spark: SparkSession, root: str, kinds: list[str] | None = None) -> DataFrame:
    """Distinct requests (a replayed ``seq`` once) with their ``kind``, optionally of some kinds.

    Replays are exact copies, so a whole-row ``distinct`` keeps one row per ``seq``.
    """
    return distinct_requests(scan_table(spark, root, "api_requests"), kinds)


def distinct_requests(raw: DataFrame, kinds: list[str] | None = None) -> DataFrame:
    """``read_requests`` over an already loaded request log."""
    df = raw
    if kinds:
        df = df.where(request_kind().isin(kinds))
    return df.distinct().withColumn("kind", request_kind())


def with_fields(requests: DataFrame, names: list[str]) -> DataFrame:
    """Add ``body_ok`` and one column per body field (a no-op when already present)."""
    if "body_ok" in requests.columns and all(n in requests.columns for n in names):
        return requests
    out = requests.withColumn("body_ok", body_ok("body"))
    fields = F.from_json("body", ", ".join(f"{n} string" for n in names), STRICT)
    return out.withColumns({n: F.when(F.col("body_ok"), fields[n]) for n in names})


def ingest_api_requests(requests: DataFrame) -> DataFrame:
    """One typed row per distinct request: kind, body_ok and the main fields.

    ``requests`` holds one row per ``seq`` with a ``kind`` (see ``read_requests``).
    """
    fields = with_fields(requests, ["student_id", "semester", "course_id", "staff_id"])
    course_from_path = F.regexp_extract("path", DELETE_COURSE_PATH, 1)
    user_from_path = F.regexp_extract("path", DELETE_USER_PATH, 1)
    return fields.select(
        "seq", "received_at", "kind", "body_ok", "student_id", "semester",
        F.when(F.col("kind") == "delete_course", course_from_path)
        .otherwise(F.col("course_id")).alias("course_id"),
        "staff_id",
        F.when(F.col("kind") == "delete_user", user_from_path.try_cast("bigint"))
        .alias("target_user_id"),
        F.when(F.col("kind") == "grades", F.array_size(grade_array()))
        .cast("int").alias("grade_count"),
    )


def flatten_grade_submissions(requests: DataFrame) -> DataFrame:
    """One row per element of each grade submission's ``grades`` array.

    ``requests`` holds the distinct grade-submission requests. Keeps the 0-based position, the
    raw score texts and whether each score key was present. Elements that are not objects give
    null fields. Only bodies that are JSON objects with an array ``grades`` contribute.
    """
    base = requests.select(
        "seq",
        json_field("course_id").alias("course_id"),
        json_field("semester").alias("semester"),
        grade_array().alias("elements"),
    )
    flat = base.select("seq", "course_id", "semester",
                       F.posexplode("elements").alias("position", "element"))
    obj = body_ok("element")
    return flat.select(
        "seq", F.col("position").cast("int").alias("position"), "course_id", "semester",
        F.when(obj, json_field("student_id", "element")).alias("student_id"),
        F.when(obj, json_field("usual_score", "element")).alias("usual_score_raw"),
        F.when(obj, json_field("final_score", "element")).alias("final_score_raw"),
        (obj & has_key("usual_score", "element")).alias("usual_present"),
        (obj & has_key("final_score", "element")).alias("final_present"),
    )
