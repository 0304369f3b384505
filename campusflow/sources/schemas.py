"""Declared schemas of the academic tables as their raw extracts store them.

Every read uses these schemas instead of inferring one, so a drifted file fails loudly and column
pruning reaches the Parquet scan.
"""

from __future__ import annotations

from pyspark.sql.types import (BooleanType, DateType, DecimalType, IntegerType, LongType,
                               StringType, StructField, StructType, TimestampNTZType,
                               TimestampType)

S, L, I = StringType(), LongType(), IntegerType()
NTZ, TS, D = TimestampNTZType(), TimestampType(), DateType()
SCORE = DecimalType(5, 2)


def _schema(*fields: tuple) -> StructType:
    return StructType([StructField(name, dtype, True) for name, dtype in fields])


SCHEMAS: dict[str, StructType] = {
    "department": _schema(("dept_id", S), ("dept_name", S), ("address", S), ("phone_code", S)),
    "semester": _schema(("semester_id", S), ("is_current", BooleanType()), ("created_at", NTZ)),
    "login_info": _schema(("user_id", L), ("username", S), ("role", S), ("created_at", NTZ),
                          ("updated_at", NTZ)),
    "student": _schema(("student_id", S), ("user_id", L), ("name", S), ("sex", S),
                       ("date_of_birth", D), ("native_place", S), ("mobile_phone", S),
                       ("dept_id", S), ("status", S)),
    "teacher": _schema(("staff_id", S), ("user_id", L), ("name", S), ("sex", S),
                       ("date_of_birth", D), ("professional_ranks", S),
                       ("salary", DecimalType(10, 2)), ("dept_id", S)),
    "course": _schema(("course_id", S), ("course_name", S), ("credit", I), ("credit_hours", I),
                      ("dept_id", S)),
    "class_offering": _schema(("semester", S), ("course_id", S), ("staff_id", S),
                              ("class_time", NTZ)),
    "course_selection": _schema(("id", L), ("student_id", S), ("semester", S), ("course_id", S),
                                ("staff_id", S)),
    "score_record": _schema(("id", L), ("course_selection_id", L), ("usual_score", SCORE),
                            ("final_score", SCORE), ("total_score", SCORE), ("updated_at", NTZ)),
    "homework_log": _schema(("id", L), ("course_selection_id", L), ("title", S),
                            ("description", S), ("submit_time", NTZ), ("score", SCORE),
                            ("attachment_url", S)),
    "homework_deadline": _schema(("homework_id", L), ("due_time", NTZ)),
    "quiz_log": _schema(("id", L), ("course_selection_id", L), ("quiz_name", S),
                        ("quiz_date", NTZ), ("score", SCORE)),
    "user_activity_log": _schema(("log_id", L), ("user_id", L), ("action", S),
                                 ("action_time", TS), ("ip_address", S), ("received_at", TS)),
    "api_requests": _schema(("seq", L), ("received_at", TS), ("user_id", L), ("method", S),
                            ("path", S), ("body", S)),
}

# Columns that must hold a value in each table (the DDL's NOT NULL columns).
REQUIRED: dict[str, list[str]] = {
    "department": ["dept_id", "dept_name"],
    "semester": ["semester_id"],
    "login_info": ["user_id", "username", "role"],
    "student": ["student_id", "user_id", "name", "sex", "date_of_birth", "dept_id", "status"],
    "teacher": ["staff_id", "user_id", "name", "sex", "date_of_birth", "dept_id"],
    "course": ["course_id", "course_name", "dept_id"],
    "class_offering": ["semester", "course_id", "staff_id", "class_time"],
    "course_selection": ["id", "student_id", "semester", "course_id", "staff_id"],
    "score_record": ["id", "course_selection_id"],
    "homework_log": ["id", "course_selection_id"],
    "user_activity_log": ["log_id", "user_id", "action"],
    "api_requests": ["seq", "received_at", "method", "path"],
}

# Enumerated domains (the DDL's ENUM columns); values compare as exact text.
DOMAINS: dict[str, dict[str, list[str]]] = {
    "login_info": {"role": ["admin", "teacher", "student"]},
    "student": {"sex": ["M", "F"], "status": ["active", "inactive"]},
    "teacher": {"sex": ["M", "F"]},
}

# Maximum character lengths of string columns (the DDL's CHAR/VARCHAR sizes).
LENGTHS: dict[str, int] = {
    "student_id": 8, "staff_id": 8, "course_id": 8, "dept_id": 2, "semester": 20,
    "username": 100, "name": 100, "course_name": 100, "native_place": 100,
    "professional_ranks": 100, "action": 100, "mobile_phone": 15, "ip_address": 50,
    "title": 255, "attachment_url": 255,
}

# Score columns whose values must lie in 0..100.
SCORE_COLUMNS: dict[str, list[str]] = {
    "score_record": ["usual_score", "final_score", "total_score"],
    "homework_log": ["score"],
}

# Primary and unique keys. A key given as ``lower(col)`` compares ignoring case.
KEYS: dict[str, list[list[str]]] = {
    "department": [["dept_id"]],
    "semester": [["semester_id"]],
    "login_info": [["user_id"], ["lower(username)"]],
    "student": [["student_id"]],
    "teacher": [["staff_id"]],
    "course": [["course_id"]],
    "class_offering": [["semester", "course_id", "staff_id"]],
    "course_selection": [["id"], ["student_id", "semester", "course_id"]],
    "score_record": [["id"], ["course_selection_id"]],
    "homework_log": [["id"]],
    "user_activity_log": [["log_id"]],
}

# Foreign keys: (child table, child column, parent table, parent column).
REFERENCES: list[tuple[str, str, str, str]] = [
    ("student", "user_id", "login_info", "user_id"),
    ("teacher", "user_id", "login_info", "user_id"),
    ("student", "dept_id", "department", "dept_id"),
    ("teacher", "dept_id", "department", "dept_id"),
    ("course", "dept_id", "department", "dept_id"),
    ("class_offering", "semester", "semester", "semester_id"),
    ("class_offering", "course_id", "course", "course_id"),
    ("class_offering", "staff_id", "teacher", "staff_id"),
    ("course_selection", "student_id", "student", "student_id"),
    ("course_selection", "semester", "semester", "semester_id"),
    ("course_selection", "course_id", "course", "course_id"),
    ("course_selection", "staff_id", "teacher", "staff_id"),
    ("score_record", "course_selection_id", "course_selection", "id"),
    ("homework_log", "course_selection_id", "course_selection", "id"),
    ("user_activity_log", "user_id", "login_info", "user_id"),
]

# Tables whose facts are partitioned by semester when written.
SEMESTER_PARTITIONED = {"course_selection", "class_offering"}

# Column defaults of the DDL, filled in when a row omits the column.
DEFAULTS: dict[str, dict[str, object]] = {
    "student": {"sex": "M", "date_of_birth": "2000-01-01", "status": "active"},
    "teacher": {"sex": "M", "date_of_birth": "1980-01-01"},
    "course": {"credit": 4, "credit_hours": 40},
    "semester": {"is_current": False},
}
# Columns stamped with the time of the change: on insert, and on every update.
STAMPED_ON_INSERT = {"login_info": ["created_at", "updated_at"], "semester": ["created_at"]}
STAMPED_ON_UPDATE = {"login_info": ["updated_at"], "score_record": ["updated_at"]}
