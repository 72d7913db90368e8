"""Credentials in texts: a random forest tells them from harmless strings that look alike.

Candidates are long runs of key characters, and whatever stands after a word
such as "password". The forest sees their length, how often letters, digits and
cases change, how much of them is made of common
words, whether they look like a path, and the words around them. Everything
runs as Spark expressions and Spark ML.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from motorlens.llm.spans import CONTEXT, located, matches, pieces
from motorlens.llm.texts import id_and_text

MASK = "[SECRET]"
#: Labelled findings made for training when none are given.
EXAMPLES = 4000
#: Words that fill harmless identifiers, paths and placeholders.
COMMON = (
    "test", "example", "sample", "config", "user", "name", "value", "data", "file", "path", "home", "local", "lib", "src",
    "python", "java", "script", "main", "index", "version", "page", "image", "style", "static", "assets", "http", "www",
    "html", "json", "list", "item", "table", "column", "order", "number", "date", "time", "default", "build", "module",
    "package", "class", "function", "return", "string", "your", "here", "change", "placeholder", "dummy", "abc", "xxx", "123",
    "required", "optional", "none", "null", "true", "false", "reset", "expired", "invalid", "must", "the", "and", "for", "password",
    "token", "secret", "environ", "get",
)
#: What credentials are called. A longer word such as "author" or "SECRETARY" is another one.
SECRET_WORDS = (
    r"(?:(?i:tokens?|passw(?:or)?[dt]s?|pass(?:code|phrase)|pwd|(?:api|access|private|client|secret)[_-]?keys?|secrets?"
    r"|credentials?|auth(?:orization)?|bearer)(?:(?<=[a-z])(?![a-z\u00df-\u00ff])|(?<=[A-Z])(?![A-Za-z\u00c0-\u00ff])))"
)
HARMLESS_WORDS = r"(?i)(commit|sha-?[0-9]|md5|checksum|digest|hash|uuid|guid|revision|version|file|path|href|src|build|order|serial)"

#: A secret word, perhaps in a longer name, and the assignment behind it, or the word alone.
_NAME = rf"(?=[a-cpstA-CPST]){SECRET_WORDS}[\w-]{{0,20}}+(?:[\"']?\s{{0,2}}[:=]\s{{0,2}}|\s(?:is\s)?(?!{SECRET_WORDS}))[\"']?"
#: What stands behind it, up to white space, a quote or the next parameter of a web address.
_VALUE = r"(?![\"':=]|is\s)(?:[^\s\"'<>&]|&(?!\w{1,40}=))++"
#: Signs that close a sentence or bracket and don't belong to a value.
_CLOSING = ".,;:)]}"
#: A long run of key characters that is not the name of a secret; equal signs belong to it only at its end.
_KEY = (
    r"(?<![A-Za-z0-9+/_-])(?=[A-Za-z0-9+/_-]{16})"
    rf"(?![\w-]{{0,40}}{SECRET_WORDS}[\w-]{{0,40}}[\"']?\s{{0,2}}[:=])"
    r"[A-Za-z0-9+/_-]{16,}+(?:=++(?![A-Za-z0-9+/_-]|[\"'][A-Za-z0-9]))?+(?!=)"
)
CANDIDATE = f"{_NAME}{_VALUE}|{_KEY}"
#: From this length on a credential is masked wherever its text repeats it.
LONG = 16


def _count(value: Column, pattern: str) -> Column:
    """How many characters or places match."""
    return F.length(F.regexp_replace(value, pattern, "$0\x01")) - F.length(value)


def _features(value: Column, before: Column, after: Column) -> dict[str, Column]:
    size = F.length(value).cast("double")
    near = F.right(before, F.lit(24))
    return {
        "size": size,
        "digits": _count(value, "[0-9]") / size,
        "capitals": _count(value, "[A-Z]") / size,
        "kind_changes": _count(value, "(?<=[A-Za-z])(?=[0-9])|(?<=[0-9])(?=[A-Za-z])") / size,
        "case_changes": _count(value, "(?<=[a-z])(?=[A-Z])|(?<=[A-Z])(?=[a-z])") / size,
        "separators": _count(value, "[/_-]") / size,
        "signs": _count(value, "[^A-Za-z0-9/_-]") / size,
        "in_words": F.lit(1.0) - F.length(F.regexp_replace(F.lower(value), "|".join(COMMON), "")) / size,
        "repeats": _count(value, r"(.)(?=\1)") / size,
        "hexadecimal": value.rlike("^[0-9a-f]+$").cast("double"),
        "path": (before.rlike(r"[/.\\]$") | after.rlike(r"^\.[a-z]{2,4}\b") | value.rlike("^/|[a-z]/[a-z]")).cast("double"),
        "assigned": near.rlike("[:=]\\s*[\"']?$").cast("double"),
        "secret_word": near.rlike(SECRET_WORDS).cast("double"),
        "harmless_word": near.rlike(HARMLESS_WORDS).cast("double"),
    }


def _own_value(at: Column) -> Column:
    """A match without the secret word before the value and the closing signs behind it."""
    name = F.regexp_extract(at["value"], f"^{_NAME}", 0)
    value = F.rtrim(F.substr(at["value"], F.length(name) + 1), F.lit(_CLOSING))
    start = at["start"] + F.length(name)
    return F.struct(value.alias("value"), start.alias("start"), (start + F.length(value)).alias("end"),
                    F.right(F.concat(at["before"], name), F.lit(CONTEXT)).alias("before"), at["after"].alias("after"))


def example_findings(spark: SparkSession, n: int = EXAMPLES) -> DataFrame:
    """Labelled findings made by rule: ``before``, ``value``, ``after`` and ``secret`` (1 or 0).

    Half are random keys after words such as "token", half are commit and file
    hashes, identifiers, paths, time stamps and placeholders. Half as many again
    are short: passwords, and what else stands after such words.
    """
    pick = lambda salt, *options: F.element_at(F.array(*options), (F.pmod(F.xxhash64("id", F.lit(salt)), F.lit(len(options))) + 1).cast("int"))
    text = lambda salt, *options: pick(salt, *map(F.lit, options))
    key = F.sha2(F.col("id").cast("string"), 512)
    packed = F.regexp_replace(F.base64(F.unhex(key)), "[+/=]", "")
    number = F.col("id").cast("string")
    secret = pick("s", F.substring(key, 1, 32), F.substring(key, 1, 40), F.substring(key, 1, 64), F.substring(packed, 1, 24),
                  F.substring(packed, 1, 40), F.concat(F.lit("AK"), F.upper(F.substring(packed, 1, 18))))
    word = lambda salt: text(salt, *COMMON[:40])
    hashed = pick("h", F.substring(key, 1, 32), F.substring(key, 1, 40), F.substring(key, 1, 64))
    named = pick("n", F.concat_ws("_", word("a"), word("b"), word("c"), number), F.concat_ws("/", F.lit(""), word("a"), word("b"), word("c"), number),
                 F.concat_ws("-", word("a"), word("b"), F.lit("2024-01-02T10"), number), F.concat(F.lit("xxxxxxxxxxxxxxxx"), number),
                 F.concat(F.lit("your_example_key_here_"), number))
    words_for = text("w", "token", "secret", "password", "api_key", "apikey", "access_key", "auth_token", "client_secret", "private_key", "credentials")
    words_against = text("v", "commit", "sha256", "md5", "checksum", "digest", "revision", "uuid", "etag hash", "build", "file")
    sign = text("e", " = \"", ": \"", "=", ": ", " = '", " ")
    close = text("q", "\"", "'", " ", "\n", "\" and ")
    row = lambda before, value, label: F.struct(before.alias("before"), value.alias("value"), close.alias("after"), F.lit(label).alias("secret"))
    made = F.when(F.col("id") % 2 == 0, row(F.concat(words_for, sign), secret, 1.0)).when(
        F.col("id") % 4 == 1, row(F.concat(words_against, sign), hashed, 0.0)).otherwise(
        row(F.concat(F.when(F.col("id") % 3 == 0, words_for).otherwise(word("d")), sign), named, 0.0))
    mark = text("m", "!", "&", "$", "#", "%", "@", "*", "?", "-", "_", "")
    size = F.pmod(F.xxhash64("id", F.lit("z")), F.lit(8)).cast("int")
    password = pick("p", F.concat(F.substring(packed, 1, 5), mark, packed.substr(F.lit(9), size + 2)), packed.substr(F.lit(3), size + 7),
                    F.concat(F.initcap(word("a")), mark, F.substring(number, -3, 3), mark), F.concat(F.substring(packed, 1, 3), mark, F.substring(key, 1, 4)))
    plain = pick("o", word("a"), F.initcap(word("a")), F.concat(word("a"), F.lit("_"), word("b")), F.concat(F.lit("${"), F.upper(word("a")), F.lit("_PASSWORD}")),
                 text("r", *COMMON[54:]), F.concat(word("a"), F.lit("."), word("b"), F.lit("()")), F.concat(F.lit("your_"), word("a")), F.substring(number, -2, 2))
    short = F.when(F.col("id") % 2 == 0, row(F.concat(words_for, sign), password, 1.0)).otherwise(row(F.concat(words_for, sign), plain, 0.0))
    return spark.range(n + n // 2).select(F.when(F.col("id") < n, made).otherwise(short).alias("row")).select("row.*")


def fit_forest(labelled: DataFrame) -> PipelineModel:
    """Train the forest on labelled findings."""
    columns = _features(F.col("value"), F.col("before"), F.col("after"))
    rows = labelled.select(F.col("secret").cast("double").alias("secret"), *(c.alias(k) for k, c in columns.items()))
    forest = RandomForestClassifier(labelCol="secret", featuresCol="features", numTrees=30, maxDepth=7, seed=5)
    return Pipeline(stages=[VectorAssembler(inputCols=list(columns), outputCol="features"), forest]).fit(rows)


def find_secrets(docs: DataFrame, labelled: DataFrame | None = None, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per credential: ``doc_id``, its ``start`` and ``end`` in code points, ``value`` and ``probability``.

    A candidate is what stands after a secret word, whatever its length and
    signs, or has 16 or more key characters. It has a letter and a digit, unless
    it is assigned to a secret word. Those the forest gives less than one half
    are dropped as false findings. ``labelled`` (``before``, ``value``, ``after``, ``secret``)
    replaces the examples made by rule. NULL and empty texts have no findings.
    """
    forest = fit_forest(example_findings(docs.sparkSession) if labelled is None else labelled)
    texts = id_and_text(docs, id_col, text_col).withColumn("found", matches("text", CANDIDATE))
    texts = texts.filter(F.size("found") > 0)
    texts = texts.select("doc_id", "found", pieces("text", CANDIDATE, F.col("found")).alias("between"))
    rows = texts.select("doc_id", F.explode(F.filter(F.transform(located(F.col("found"), F.col("between")), _own_value),
                        lambda x: (x["value"].rlike("[0-9]") & x["value"].rlike("[A-Za-z]"))
                        | ((x["value"] != "") & x["before"].rlike(rf"{SECRET_WORDS}[\w-]{{0,20}}[\"']?\s{{0,2}}[:=]\s{{0,2}}[\"']?$")))).alias("at")).select("doc_id", "at.*")
    columns = _features(F.col("value"), F.col("before"), F.col("after"))
    judged = forest.transform(rows.select("doc_id", "start", "end", "value", *(c.alias(k) for k, c in columns.items())))
    return judged.withColumn("likely", vector_to_array("probability")[1]).filter("likely >= 0.5").select(
        "doc_id", "start", "end", "value", F.col("likely").alias("probability"))


def mask_secrets(docs: DataFrame, labelled: DataFrame | None = None) -> DataFrame:
    """All documents with every credential in their text replaced by ``MASK``; other columns stay.

    Credentials go back to the id and text they come from, so documents
    without an id, or with one that others share, are masked by their own.
    """
    source = F.struct(F.col("doc_id"), F.xxhash64("text").alias("mark"))
    found = find_secrets(docs.select(source.alias("doc_id"), "text"), labelled).groupBy(F.col("doc_id").alias("_source")).agg(
        F.sort_array(F.collect_set(F.struct("start", "end", "value")), asc=False).alias("_secrets"))
    # From the last to the first, so that positions stay true.
    masked = F.aggregate("_secrets", F.col("text"), lambda text, at: F.concat(
        F.left(text, at["start"].cast("int")), F.lit(MASK), F.substr(text, (at["end"] + 1).cast("int"))))
    masked = F.aggregate(F.filter("_secrets", lambda at: F.length(at["value"]) >= LONG), masked,
                         lambda text, at: F.replace(text, at["value"], F.lit(MASK)))
    return docs.join(found, source == F.col("_source"), "left").withColumn(
        "text", F.when(F.col("_secrets").isNull(), F.col("text")).otherwise(masked)).select(*docs.columns)
