"""One-request-at-a-time models of the request operators, in plain Python.

They follow the rules literally, request by request in seq order, and serve as the brute-force
answer the Spark operators are compared with on small inputs.
"""

from __future__ import annotations

import json
import math
from datetime import datetime, timedelta, timezone

START = datetime(2026, 11, 1, tzinfo=timezone.utc)
END = START + timedelta(days=60)


def field(body, name):
    """Body field by the field rule; None when the body is not a JSON object."""
    try:
        obj = json.loads(body) if body is not None else None
    except (ValueError, TypeError):
        return None, False
    if not isinstance(obj, dict):
        return None, False
    value = obj.get(name)
    if value is None:
        return None, True
    if isinstance(value, str):
        return value, True
    return json.dumps(value), True


def parse(body, names):
    try:
        obj = json.loads(body) if body is not None else None
    except (ValueError, TypeError):
        obj = None
    if not isinstance(obj, dict):
        return None
    out = {}
    for n in names:
        v = obj.get(n)
        out[n] = v if (v is None or isinstance(v, str)) else json.dumps(v)
    return out


def in_window(ts):
    if ts.tzinfo is None:
        ts = ts.replace(tzinfo=timezone.utc)
    return START <= ts <= END


def enrol_and_withdraw(requests, enrolled, students, semesters, courses, teachers,
                       graded_keys, homework_keys, capacity=50):
    """requests: list of (seq, received_at, kind, body) in any order; enrolled: list of
    (id, student_id, semester, course_id) rows present at the start (ids distinct).
    Returns {seq: outcome}."""
    rows_per_key = {}
    for _id, st, se, co in enrolled:
        rows_per_key[(st, se, co)] = rows_per_key.get((st, se, co), 0) + 1
    present = set(rows_per_key)
    counts = {}
    for key, n in rows_per_key.items():
        g = (key[2], key[1])
        counts[g] = counts.get(g, 0) + n
    out = {}
    for seq, received, kind, body in sorted(requests, key=lambda r: r[0]):
        f = parse(body, ["student_id", "semester", "course_id", "staff_id"])
        if f is None:
            out[seq] = "bad_request"
            continue
        if not in_window(received):
            out[seq] = "window_closed"
            continue
        key = (f["student_id"], f["semester"], f["course_id"])
        group = (f["course_id"], f["semester"])
        if kind == "enrol":
            if None not in key and key in present:
                out[seq] = "already_selected"
            elif counts.get(group, 0) >= capacity:
                out[seq] = "course_full"
            elif (f["student_id"] not in students or f["semester"] not in semesters
                  or f["course_id"] not in courses or f["staff_id"] not in teachers):
                out[seq] = "invalid_reference"
            else:
                out[seq] = "accepted"
                present.add(key)
                rows_per_key[key] = 1
                counts[group] = counts.get(group, 0) + 1
        else:
            if key not in present:
                out[seq] = "not_found"
            elif key in graded_keys:
                out[seq] = "has_grades"
            elif key in homework_keys:
                out[seq] = "has_dependents"
            else:
                out[seq] = "withdrawn"
                present.discard(key)
                counts[group] -= rows_per_key.pop(key)
    return out


def number_ok(raw):
    """A present, non-null score text is valid when it is a finite number in 0..100."""
    import re
    if not re.match(r"^\s*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\s*$", raw):
        return False
    v = float(raw)
    return math.isfinite(v) and 0 <= v <= 100


def _score_text(raw):
    from decimal import ROUND_HALF_UP, Decimal
    if raw is None:
        return None
    return Decimal(raw.strip()).quantize(Decimal("0.01"), rounding=ROUND_HALF_UP)


def _blend(u, f):
    from decimal import ROUND_HALF_UP, Decimal
    if u is None or f is None:
        return None
    return (u * Decimal("0.4") + f * Decimal("0.6")).quantize(Decimal("0.01"),
                                                             rounding=ROUND_HALF_UP)


def apply_grades(submissions, enrolments, scores, recalculations=()):
    """submissions and recalculations: lists of (seq, body); enrolments: list of (id, student_id, course_id,
    semester); scores: dict score_id -> [course_selection_id, usual, final, total] (Decimals).
    Applies in seq order; returns (scores, touched course_selection_ids, void seqs)."""
    target = {}
    for eid, st, co, se in enrolments:
        k = (st, co, se)
        target[k] = min(eid, target.get(k, eid))
    rows_of = {}
    for sid, row in scores.items():
        rows_of.setdefault(row[0], []).append(sid)
    next_id = max(scores, default=0)
    touched, void = set(), set()
    course_of = {eid: (co, se) for eid, _, co, se in enrolments}
    recalculating = {seq for seq, _ in recalculations}
    for seq, body in sorted([*submissions, *recalculations]):
        try:
            obj = json.loads(body) if body is not None else None
        except (ValueError, TypeError):
            obj = None
        def text(v):
            return v if (v is None or isinstance(v, str)) else json.dumps(v)
        if seq in recalculating:
            asked = (text(obj.get("course_id")), text(obj.get("semester"))) \
                if isinstance(obj, dict) else (None, None)
            for row in scores.values():
                if None not in asked and course_of.get(row[0]) == asked:
                    row[3] = _blend(row[1], row[2])
                    touched.add(row[0])
            continue
        if (not isinstance(obj, dict) or obj.get("course_id") is None
                or obj.get("semester") is None or not isinstance(obj.get("grades"), list)):
            void.add(seq)
            continue
        ok = True
        for g in obj["grades"]:
            if not isinstance(g, dict) or g.get("student_id") is None:
                ok = False
                break
            for part in ("usual_score", "final_score"):
                raw = text(g.get(part))
                if raw is not None and not number_ok(raw):
                    ok = False
        if not ok:
            void.add(seq)
            continue
        co, se = text(obj["course_id"]), text(obj["semester"])
        for g in obj["grades"]:
            k = (text(g["student_id"]), co, se)
            if k not in target:
                continue
            eid = target[k]
            u, f = _score_text(text(g.get("usual_score"))), _score_text(text(g.get("final_score")))
            b = _blend(u, f)
            touched.add(eid)
            if eid in rows_of:
                for sid in rows_of[eid]:
                    row = scores[sid]
                    row[1], row[2] = u, f
                    if b is not None:
                        row[3] = b
            else:
                next_id += 1
                scores[next_id] = [eid, u, f, b]
                rows_of[eid] = [next_id]
    return scores, touched, void


def _obj(body):
    try:
        obj = json.loads(body) if body is not None else None
    except (ValueError, TypeError):
        return None
    return obj if isinstance(obj, dict) else None


def _text(v):
    return v if (v is None or isinstance(v, str)) else json.dumps(v)


def _empty(v):
    return v is None or v == ""


def assign_teaching(requests, offerings, teachers, courses, semesters):
    """requests: (seq, body); offerings: set of (semester, course_id, staff_id)."""
    import re
    present = set(offerings)
    out = {}
    for seq, body in sorted(requests):
        o = _obj(body)
        if o is None:
            out[seq] = "bad_request"
            continue
        st, co, se, ct = (_text(o.get(k)) for k in ("staff_id", "course_id", "semester",
                                                     "class_time"))
        if any(_empty(v) for v in (st, co, se, ct)):
            out[seq] = "missing_field"
        elif st not in teachers:
            out[seq] = "unknown_teacher"
        elif co not in courses:
            out[seq] = "unknown_course"
        elif se not in semesters:
            out[seq] = "unknown_semester"
        elif not (re.fullmatch(r"\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}", ct)
                  or re.fullmatch(r"\d{4}-\d{2}-\d{2}T\d{2}:\d{2}", ct)):
            out[seq] = "invalid_time"
        elif (se, co, st) in present:
            out[seq] = "updated"
        else:
            out[seq] = "inserted"
            present.add((se, co, st))
    return out


def remove_teaching(requests, offerings, enrolment_counts):
    present = set(offerings)
    out = {}
    for seq, body in sorted(requests):
        o = _obj(body)
        if o is None:
            out[seq] = ("bad_request", None)
            continue
        st, co, se = (_text(o.get(k)) for k in ("staff_id", "course_id", "semester"))
        if any(_empty(v) for v in (st, co, se)):
            out[seq] = ("missing_field", None)
        elif enrolment_counts.get((se, co, st), 0) > 0:
            out[seq] = ("has_enrolments", enrolment_counts[(se, co, st)])
        elif (se, co, st) not in present:
            out[seq] = ("not_found", None)
        else:
            out[seq] = ("removed", None)
            present.discard((se, co, st))
    return out


def create_semesters(requests, semesters):
    import re
    present = set(semesters)
    out = {}
    for seq, body in sorted(requests):
        o = _obj(body)
        if o is None:
            out[seq] = "bad_request"
            continue
        s = _text(o.get("semester"))
        if _empty(s):
            out[seq] = "missing_field"
        elif not re.fullmatch(r"[0-9]{4}-[0-9]{4}-[12]", s):
            out[seq] = "bad_format"
        elif s in present:
            out[seq] = "exists"
        else:
            out[seq] = "created"
            present.add(s)
    return out


def _credit(body_obj, key):
    import re
    v = body_obj.get(key)
    if isinstance(v, bool) or v is None:
        return None
    if isinstance(v, (int, float)):
        return int(v) if math.isfinite(v) else None
    if isinstance(v, str) and re.fullmatch(r"\s*[+-]?[0-9]+\s*", v):
        return int(v.strip())
    return None


def add_courses(requests, courses, departments):
    present = set(courses)
    out = {}
    for seq, body in sorted(requests):
        o = _obj(body)
        credit = _credit(o, "credit") if o is not None else None
        if (o is None or o.get("course_id") is None or o.get("course_name") is None
                or o.get("dept_id") is None or credit is None):
            out[seq] = ("bad_request", None, None)
            continue
        cid, dept = _text(o["course_id"]), _text(o["dept_id"])
        if cid in present:
            out[seq] = ("exists", None, None)
        elif dept not in departments:
            out[seq] = ("unknown_department", None, None)
        else:
            hours = _credit(o, "credit_hours") if "credit_hours" in o else credit * 10
            out[seq] = ("added", credit, hours)
            present.add(cid)
    return out


def delete_courses(requests, courses, offered, enrolled):
    present = set(courses)
    out = {}
    for seq, path in sorted(requests):
        cid = path[len("/api/admin/courses/"):]
        if cid not in present:
            out[seq] = "not_found"
        elif cid in offered:
            out[seq] = "has_offerings"
        elif cid in enrolled:
            out[seq] = "has_enrolments"
        else:
            out[seq] = "deleted"
            present.discard(cid)
    return out


def create_users(requests, max_user_id, usernames, role_ids, departments):
    """role_ids: (role, student or staff id) of the existing profiles."""
    names = {u.lower() for u in usernames}
    ids = set(role_ids)
    out = {}
    next_id = max_user_id
    for seq, body in sorted(requests):
        o = _obj(body)
        role = _text(o.get("role")) if o else None
        if (o is None or o.get("username") is None or role is None or o.get("name") is None
                or role not in ("student", "teacher", "admin")
                or (role in ("student", "teacher") and o.get("dept_id") is None)):
            out[seq] = ("bad_request", None, None)
            continue
        next_id += 1
        uid = next_id
        if role == "admin":
            rid = None
        else:
            supplied = _text(o.get("student_id" if role == "student" else "staff_id"))
            rid = (supplied if supplied is not None else ("S" if role == "student" else "T")
                   + str(uid))[:8]
        uname = _text(o["username"]).lower()
        if uname in names:
            out[seq] = ("duplicate_username", uid, rid)
        elif rid is not None and (role, rid) in ids:
            out[seq] = ("duplicate_key", uid, rid)
        elif role != "admin" and _text(o.get("dept_id")) not in departments:
            out[seq] = ("invalid_reference", uid, rid)
        else:
            out[seq] = ("created", uid, rid)
            names.add(uname)
            if rid is not None:
                ids.add((role, rid))
    return out


def delete_users(requests, accounts, enrolled_students, offering_teachers, active_users,
                 named_teachers):
    """accounts: {user_id: role}; the other arguments are sets of user ids."""
    present = dict(accounts)
    out = {}
    for seq, path in sorted(requests):
        try:
            uid = int(path[len("/api/admin/users/"):])
        except ValueError:
            uid = None
        if uid not in present:
            out[seq] = "not_found"
            continue
        role = present[uid]
        admins = sum(1 for r in present.values() if r == "admin")
        if role == "student" and uid in enrolled_students:
            out[seq] = "has_enrolments"
        elif role == "teacher" and uid in offering_teachers:
            out[seq] = "has_offerings"
        elif role == "admin" and admins <= 1:
            out[seq] = "last_admin"
        elif uid in active_users or uid in named_teachers:
            out[seq] = "has_dependents"
        else:
            out[seq] = "deleted"
            del present[uid]
    return out


def replay(requests, tables, capacity=50):
    """All kinds of request, one at a time. requests: (seq, received_at, method, path, body), each
    seq once; tables: lists of dicts by table name. Returns ({seq: outcome}, the new tables)."""
    import copy
    import re
    db = copy.deepcopy(tables)
    selection = {r["id"]: r for r in db["course_selection"]}
    next_user = max((r["user_id"] for r in db["login_info"]), default=0)
    next_enrolment = max(selection, default=0)
    next_score = max((r["id"] for r in db["score_record"]), default=0)
    worked = {r["course_selection_id"] for r in db["homework_log"]}
    active = {r["user_id"] for r in db["user_activity_log"]}
    out = {}

    def has(table, **values):
        return any(all(r[c] == v for c, v in values.items()) for r in db[table])

    def drop(table, **values):
        db[table] = [r for r in db[table] if not all(r[c] == v for c, v in values.items())]

    def enrolled(st, se, co):
        return [r for r in selection.values()
                if (r["student_id"], r["semester"], r["course_id"]) == (st, se, co)]

    def decide(received, method, path, body):
        nonlocal next_user, next_enrolment, next_score
        o = _obj(body)

        def get(*names):
            return [_text(o.get(n)) for n in names]

        route = (method, path)
        if route == ("POST", "/api/course-selection") or route == ("DELETE",
                                                                    "/api/course-withdrawal"):
            if o is None:
                return "bad_request"
            if not in_window(received):
                return "window_closed"
            st, se, co, sta = get("student_id", "semester", "course_id", "staff_id")
            rows = enrolled(st, se, co)
            if method == "POST":
                if rows:
                    return "already_selected"
                if sum((r["course_id"], r["semester"]) == (co, se)
                       for r in selection.values()) >= capacity:
                    return "course_full"
                if not (has("student", student_id=st) and has("semester", semester_id=se)
                        and has("course", course_id=co) and has("teacher", staff_id=sta)):
                    return "invalid_reference"
                next_enrolment += 1
                selection[next_enrolment] = {"id": next_enrolment, "student_id": st,
                                             "semester": se, "course_id": co, "staff_id": sta}
                return "accepted"
            if not rows:
                return "not_found"
            if any(has("score_record", course_selection_id=r["id"]) for r in rows):
                return "has_grades"
            if any(r["id"] in worked for r in rows):
                return "has_dependents"
            for r in rows:
                del selection[r["id"]]
            return "withdrawn"
        if path in ("/api/teacher/grades", "/api/teacher/calculate-grades"):
            scores = {r["id"]: [r["course_selection_id"], r["usual_score"], r["final_score"],
                                r["total_score"]] for r in db["score_record"]}
            enr = [(r["id"], r["student_id"], r["course_id"], r["semester"])
                   for r in selection.values()]
            one = [(0, body)]
            after, _, void = apply_grades(*((one, enr, scores) if path.endswith("/grades")
                                            else ([], enr, scores, one)))
            db["score_record"] = [
                {"id": i, "course_selection_id": v[0], "usual_score": v[1], "final_score": v[2],
                 "total_score": v[3]} for i, v in after.items()]
            if path.endswith("/grades"):
                return "void" if void else "stored"
            return "bad_request" if o is None else "recalculated"
        if path in ("/api/admin/assign-course", "/api/admin/remove-course"):
            if o is None:
                return "bad_request"
            se, co, sta, ct = get("semester", "course_id", "staff_id", "class_time")
            offering = {"semester": se, "course_id": co, "staff_id": sta}
            if method == "DELETE":
                if any(_empty(v) for v in (se, co, sta)):
                    return "missing_field"
                if any(all(r[c] == v for c, v in offering.items()) for r in selection.values()):
                    return "has_enrolments"
                if not has("class_offering", **offering):
                    return "not_found"
                drop("class_offering", **offering)
                return "removed"
            outcome = assign_teaching(
                [(0, body)], {(r["semester"], r["course_id"], r["staff_id"])
                              for r in db["class_offering"]},
                {r["staff_id"] for r in db["teacher"]}, {r["course_id"] for r in db["course"]},
                {r["semester_id"] for r in db["semester"]})[0]
            if outcome in ("inserted", "updated"):
                drop("class_offering", **offering)
                db["class_offering"].append({**offering,
                                             "class_time": datetime.fromisoformat(ct)})
            return outcome
        if path == "/api/admin/semesters":
            outcome = create_semesters([(0, body)], {r["semester_id"] for r in db["semester"]})[0]
            if outcome == "created":
                db["semester"].append({"semester_id": get("semester")[0], "is_current": False})
            return outcome
        if path == "/api/admin/semesters/current":
            if o is None:
                return "bad_request"
            se = get("semester")[0]
            if _empty(se):
                return "missing_field"
            if not has("semester", semester_id=se):
                return "unknown"
            for r in db["semester"]:
                r["is_current"] = r["semester_id"] == se
            return "applied"
        if path == "/api/admin/courses":
            outcome, credit, hours = add_courses(
                [(0, body)], {r["course_id"] for r in db["course"]},
                {r["dept_id"] for r in db["department"]})[0]
            if outcome == "added":
                co, name, dept = get("course_id", "course_name", "dept_id")
                db["course"].append({"course_id": co, "course_name": name, "credit": credit,
                                     "credit_hours": hours, "dept_id": dept})
            return outcome
        if path.startswith("/api/admin/courses/"):
            outcome = delete_courses([(0, path)], {r["course_id"] for r in db["course"]},
                                     {r["course_id"] for r in db["class_offering"]},
                                     {r["course_id"] for r in selection.values()})[0]
            if outcome == "deleted":
                drop("course", course_id=path[len("/api/admin/courses/"):])
            return outcome
        if path == "/api/admin/users":
            outcome, uid, rid = create_users(
                [(0, body)], next_user, {r["username"] for r in db["login_info"]},
                {("student", r["student_id"]) for r in db["student"]}
                | {("teacher", r["staff_id"]) for r in db["teacher"]},
                {r["dept_id"] for r in db["department"]})[0]
            next_user = uid or next_user
            if outcome == "created":
                username, role = get("username", "role")
                db["login_info"].append({"user_id": uid, "username": username, "role": role})
                if role != "admin":
                    db[role].append({"user_id": uid,
                                     "student_id" if role == "student" else "staff_id": rid})
            return outcome
        if not re.fullmatch(r"/api/admin/users/\d+", path):
            return "not_found"
        uid = int(path.rsplit("/", 1)[1])
        students = {r["student_id"] for r in db["student"] if r["user_id"] == uid}
        staff = {r["staff_id"] for r in db["teacher"] if r["user_id"] == uid}
        outcome = delete_users(
            [(0, path)], {r["user_id"]: r["role"] for r in db["login_info"]},
            {uid} if any(r["student_id"] in students for r in selection.values()) else set(),
            {uid} if any(r["staff_id"] in staff for r in db["class_offering"]) else set(), active,
            {uid} if any(r["staff_id"] in staff for r in selection.values()) else set())[0]
        if outcome == "deleted":
            for table in ("login_info", "student", "teacher"):
                drop(table, user_id=uid)
        return outcome

    for seq, *request in sorted(requests):
        out[seq] = decide(*request)
    db["course_selection"] = list(selection.values())
    return out, db
