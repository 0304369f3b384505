"""Secrets in texts: a pattern lists candidates, and a random forest removes false positives.

Everything runs as DataFrame functions and Spark ML. The forest sees a candidate's length and
characters, how much of it common words cover, the path it comes from and the words beside it.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.ml.classification import (RandomForestClassificationModel, RandomForestClassifier)
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

MIN_LENGTH = 16
# Labelled findings used for training, at most.
TRAINING_ROWS = 20_000
TREES, TREE_DEPTH = 20, 6

SECRET_NAMES = "api_?key|auth(?!or)|bearer|cred|pass|priv|pwd|secret|sign|token|key"

_CHAR = "[A-Za-z0-9+/_-]"
# A long run of such characters with a digit; "=" only pads its end.
_VALUE = (f"(?<!{_CHAR})(?=[A-Za-z+/_-]*[0-9]){_CHAR}{{{MIN_LENGTH},}}+"
          "(?:={1,2}+(?![A-Za-z0-9+/_=-]))?")
_IN_NAME = r"""[^\s"'=:?&,;(){}<>\[\]]"""
_AFTER = rf"""(?:[\s"',;]{{1,3}}([A-Za-z]{{1,12}})(?!{_CHAR}|[\s"']{{0,3}}[=:]))?"""
# A run with the word before it, what joins them, and the word after it.
_BESIDE = rf"""({_IN_NAME}{{0,60}})([\s"'=:]{{0,6}})({_VALUE})"""
_FINDING = _BESIDE + _AFTER
# What a secret's name introduces, of any length and characters: all between quotes, or what is
# assigned up to a blank, a quote or the next parameter of a URL.
_NAME = f"(?<!{_IN_NAME})((?>{_IN_NAME}*?(?i:{SECRET_NAMES})){_IN_NAME}*+)"
_ASSIGN = r"""["']?\s{0,3}(?:=>|:=|={1,3}|:)\s{0,3}"""
_NAMED = (rf"""{_NAME}(?:({_ASSIGN}|\s{{1,3}})(?:"([^"\\\n]*+(?:\\.[^"\\\n]*+)*+)"|"""
          r"""'([^'\\\n]*+(?:\\.[^'\\\n]*+)*+)')|"""
          rf"""({_ASSIGN}(?:(?i:basic|bearer)\s{{1,3}})?)"""
          r"""([^\s"'&]++(?:&(?![\w.-]{1,40}=)[^\s"'&]*+)*+))""")

# Common words whose presence speaks against a random value.
COMMON_WORDS = ("about above access address admin after article author before below between change "
                "check class client code comment common config content count create data date "
                "default delete demo document dummy event example false field file first from "
                "function group home image index input item label language last license line list "
                "local main message model name never number object order other page parent part "
                "password path placeholder point product project public query record report "
                "request response result sample search secret section server service session "
                "sort source start state status string style system table template test text "
                "that time title token true type update user value version view water width with "
                "world your").split()
PASSWORD_NAMES = "pass|pwd|secret|cred"
HARMLESS_NAMES = ("blob|build|checksum|commit|digest|etag|hash|id|integrity|md5|ref|rev|sha|"
                  "trace|uuid|version")
HARMLESS_PATHS = "test|example|sample|fixture|mock|demo|docs?/"

FEATURES = ["length", "digits", "capitals", "variety", "transitions", "words", "harmless_path",
            "secret_name", "harmless_name", "assigned", "quoted", "prose_after", "password_name",
            "symbols", "blanks"]


def _share(value: Column, pattern: str) -> Column:
    return F.regexp_count(value, F.lit(pattern)) / F.length(value)


def _named_value(found: Column) -> Column:
    """(before, between, value) of a match of ``_NAMED``."""
    def group(i: int) -> Column:
        return F.regexp_extract(found, _NAMED, i)

    double, single = group(3), group(4)
    quote = F.when(double != "", '"').when(single != "", "'").otherwise("")
    # Brackets and commas at the end of a bare value belong to what surrounds it.
    bare = F.regexp_replace(group(6), r"(?<=.)[,;)\]}>]+$", "")
    return F.struct(group(1).alias("before"),
                    F.concat(group(2), group(5), quote).alias("between"),
                    F.concat(double, single, bare).alias("value"))


def _long_run(found: Column) -> Column:
    """(before, between, value) of a match of ``_FINDING``."""
    return F.struct(*[F.regexp_extract(found, _BESIDE, i + 1).alias(name)
                      for i, name in enumerate(("before", "between", "value"))])


def candidates(docs: DataFrame, doc_id: str, text: str, path: str | None) -> DataFrame:
    """(doc_id, text_key, path, value, before, between, after, lead) of every candidate.

    ``lead`` is the text from the name to the value as it stands. A long run inside a value that
    a secret's name introduces is no candidate of its own.
    """
    def matches(pattern: str, parts: Callable[[Column], Column], after: int) -> Column:
        """The different matches with their parts and the word after them, a group."""
        found = F.array_distinct(F.regexp_extract_all(text, F.lit(pattern), F.lit(0)))
        return F.transform(found, lambda m: F.struct(
            parts(m).alias("parts"), F.lower(F.regexp_extract(m, pattern, after)).alias("after")))

    def whole(found: Column) -> Column:
        parts = found["parts"]
        return F.concat(parts["before"], parts["between"], parts["value"])

    listed = docs.where(F.col(text).rlike(f"{_VALUE}|{_NAMED}")).select(
        F.col(doc_id).alias("doc_id"), F.xxhash64(text).alias("text_key"),
        (F.col(path).cast("string") if path else F.lit("")).alias("path"),
        matches(_NAMED + _AFTER, _named_value, 7).alias("named"),
        matches(_FINDING, _long_run, 4).alias("runs"))
    runs = F.filter("runs", lambda r: ~F.exists("named", lambda n: F.contains(whole(n), whole(r))))
    found = listed.select("doc_id", "text_key", "path", F.explode(F.array_distinct(
        F.concat(F.filter("named", lambda n: n["parts"]["value"] != ""), runs))).alias("found"))
    parts = F.col("found.parts")
    return found.select(
        "doc_id", "text_key", F.coalesce("path", F.lit("")).alias("path"),
        parts["value"].alias("value"), F.lower(parts["before"]).alias("before"),
        parts["between"].alias("between"), F.col("found.after").alias("after"),
        F.concat(parts["before"], parts["between"]).alias("lead"))


def with_features(findings: DataFrame) -> DataFrame:
    """Add the numbers that the forest sees."""
    value = F.col("value")
    letters = F.lower(value)
    covered = F.length(F.regexp_replace(letters, "|".join(COMMON_WORDS), ""))
    numbers = {
        "length": F.length(value), "digits": _share(value, "[0-9]"),
        "capitals": _share(value, "[A-Z]"),
        "variety": F.size(F.array_distinct(F.split(value, ""))) / F.least(F.length(value),
                                                                          F.lit(32)),
        "transitions": _share(value, "(?<=[0-9])(?=[A-Za-z])|(?<=[A-Za-z])(?=[0-9])"
                                     "|(?<=[a-z])(?=[A-Z])"),
        "words": 1 - covered / F.length(value),
        "harmless_path": F.lower("path").rlike(HARMLESS_PATHS),
        "secret_name": F.col("before").rlike(SECRET_NAMES),
        "harmless_name": F.col("before").rlike(f"(?:^|[^a-z])(?:{HARMLESS_NAMES})(?:$|[^a-z])"),
        "assigned": F.col("between").rlike("[=:]"),
        "quoted": F.col("between").rlike("[\"']"),
        "prose_after": F.col("after") != "",
        "password_name": F.col("before").rlike(PASSWORD_NAMES),
        "symbols": _share(value, r"[^\p{L}\p{N}\s_-]"), "blanks": _share(value, r"\s"),
    }
    return findings.withColumns({k: v.cast("double") for k, v in numbers.items()})


def made_findings(spark: SparkSession, rows: int = 3900) -> DataFrame:
    """Labelled findings in which each row is made from a digest of its number.

    Secrets are random values, passwords and passphrases that a credential name introduces; the
    others are what is often taken for one: digests of files, long numbers, joined words,
    placeholders, and the words and code that follow such names.
    """
    n = F.col("id")
    hexes = F.sha2(n.cast("string"), 256)
    mixed = F.translate(F.base64(F.unhex(hexes)), "+/=", "xyz")
    letters = F.translate(hexes, "0123456789", "ghkmnorstu")

    def pick(items: list[str], salt: int) -> Column:
        return F.element_at(F.array(*[F.lit(x) for x in items]),
                            F.pmod(F.hash(n + salt), F.lit(len(items))) + 1)

    word, word2, word3 = (pick(COMMON_WORDS, salt) for salt in (0, 1, 5))
    short = F.substring(mixed, F.lit(1), F.pmod(F.hash(n + 3), F.lit(9)) + 6)
    few_letters = F.substring(letters, F.lit(1), F.pmod(F.hash(n + 4), F.lit(9)) + 4)
    placeholder = F.concat(pick(["<", "${", "%", "{{", "your_", "my-", "$"], 6), word,
                           pick([">", "}", "_here", "()", ""], 7))
    code = F.concat(word, F.lit("."), word2, pick(["(", "()", "[0]", ".get(", ""], 8))
    kind = n % 13
    value = (F.when(kind <= 1, F.substring(hexes, 1, 40)).when(kind == 2, mixed)
             .when(kind == 3, F.concat(short, pick(["!", "&", "#", "$1", "@x", "", ""], 9)))
             .when(kind == 4, F.concat(F.substring(short, 1, 5), pick(["!", "&", "%"], 9),
                                       F.substring(mixed, 20, 6)))
             .when(kind == 5, F.concat_ws(" ", word, few_letters, word2, word3))
             .when(kind == 6, few_letters)
             .when(kind == 7, F.substring(F.translate(hexes, "abcdef", "123456"), 1, 16))
             .when(kind == 8, F.concat_ws("-", word, word2, word, F.substring(hexes, 1, 1),
                                          F.lit("2024")))
             .when(kind == 9, F.substring(hexes, 1, 40))
             .when(kind == 10, placeholder).when(kind == 11, code)
             .otherwise(F.when(n % 2 == 0, word).otherwise(few_letters)))
    secret = kind <= 6
    password = kind.isin(5, 6)
    named = secret | (kind == 8) | (kind >= 10)
    # Bare words after a name are prose; a passphrase stands in quotes.
    bare = kind == 12
    return spark.range(rows).select(
        n.alias("doc_id"), value.alias("value"),
        F.when(password, pick(["password", "passphrase", "db_password", "pwd", "secret"], 2))
        .when(named, pick(["token", "api_key", "secret", "password", "key", "auth_token",
                           "client_secret"], 2))
        .otherwise(pick(["commit", "sha256", "id", "checksum", "", "the", "version", "etag"], 2))
        .alias("before"),
        F.when(password, pick([' = "', ': "', "='"], 10)).when(bare, pick([": ", "=", " = "], 10))
        .when(named, pick(["=", ': "', ' = "', ' = "'], 10)).otherwise(pick([": ", " ", " "], 10))
        .alias("between"), F.when(n % 5 < 3, "and").otherwise("").alias("after"),
        F.when(n % 11 == 0, "tests/data").otherwise("src/main").alias("path"),
        secret.cast("double").alias("label"))


def train_forest(labelled: DataFrame, seed: int = 7) -> RandomForestClassificationModel:
    """Fit the forest to labelled findings: the columns of ``candidates`` and ``label`` (1 for a
    secret). Of more than TRAINING_ROWS rows, those with the least fingerprints are used."""
    rows = with_features(labelled).select(*FEATURES, "label").orderBy(
        F.xxhash64(*FEATURES, "label"), *FEATURES).limit(TRAINING_ROWS)
    vectors = VectorAssembler(inputCols=FEATURES, outputCol="features").transform(rows)
    return RandomForestClassifier(numTrees=TREES, maxDepth=TREE_DEPTH, seed=seed).fit(vectors)


def _scored(docs: DataFrame, forest: RandomForestClassificationModel, doc_id: str, text: str,
            path: str | None) -> DataFrame:
    """The candidates with the forest's ``probability`` and verdict ``is_secret``."""
    found = with_features(candidates(docs, doc_id, text, path))
    probability = vector_to_array("probability")[1]
    return forest.transform(VectorAssembler(inputCols=FEATURES, outputCol="features")
                            .transform(found)) \
        .withColumn("probability", probability).withColumn("is_secret", F.col("probability") >= 0.5)


def scan_secrets(docs: DataFrame, forest: RandomForestClassificationModel,
                 doc_id: str = "doc_id", text: str = "text", path: str | None = "source"
                 ) -> DataFrame:
    """One row per candidate: (doc_id, text_key, name, value, probability, is_secret).

    ``name`` is the word before the value and ``text_key`` the text's fingerprint, which tells
    rows of one id apart. A value that stands twice in one text beside the same words is one
    candidate. Null and empty texts have none.
    """
    return _scored(docs, forest, doc_id, text, path).select(
        "doc_id", "text_key", F.col("before").alias("name"), "value", "probability", "is_secret")


def redact_secrets(docs: DataFrame, forest: RandomForestClassificationModel,
                   doc_id: str = "doc_id", text: str = "text", path: str | None = "source",
                   mark: str = "[secret]") -> DataFrame:
    """Replace every secret in the texts by ``mark``; all columns and other texts stay."""
    found = _scored(docs, forest, doc_id, text, path).where("is_secret")
    # A long run is a secret wherever it stands; a short value only behind its name.
    lead = F.when(F.col("value").rlike(f"^{_VALUE}$"), "").otherwise(F.col("lead"))
    secrets = found.groupBy(F.col("text_key").alias("_key")).agg(F.collect_set(
        F.struct(lead.alias("lead"), "value")).alias("_secrets"))
    # Longer values go first, so that none is cut by one that it contains.
    ordered = F.array_sort("_secrets", lambda a, b: F.length(b["value"]) - F.length(a["value"]))
    clean = F.aggregate(ordered, F.col(text), lambda t, s: F.replace(
        t, F.concat(s["lead"], s["value"]), F.concat(s["lead"], F.lit(mark))))
    return docs.withColumn("_key", F.xxhash64(text)).join(secrets, "_key", "left") \
        .withColumn(text, F.when(F.col("_secrets").isNull(), F.col(text)).otherwise(clean)) \
        .select(*docs.columns)
