"""Secret scanning with a random forest that removes false positives.

Candidates are long runs of letters and digits, several in a word if need be: keys and passwords,
but also card numbers, addresses and codes. Those without digits need capitals or a telling name.
What is assigned to the name of a credential may be shorter and hold marks. A random forest on length, character transitions, dictionary coverage,
path-likeness and neighbouring words tells them apart. Everything runs as Spark SQL and Spark ML.
"""

from __future__ import annotations

from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.llm.quality import WHITE
from tidemark.llm.tables import free_name, read, stored

MIN_LENGTH = 12
#: Least length of a value that is assigned to the name of a credential.
MIN_NAMED = 8
#: Labelled findings the forest is fitted on, of each label, chosen by a hash.
MAX_LABELLED = 20_000
DICTIONARY = 200
#: Names of credentials; not "author" or "tokenizer".
NAMES = "(?i)(pass|pwd|secret|token(?!i)|(api|access|account|private).?key|auth(?!ors?(?!i))|credential)"
#: Ends in the name of a credential and an assignment.
ASSIGNED = f"{NAMES}[A-Za-z0-9_-]{{0,16}}[\"']?[=:]{{1,2}}[\"']?"


def _mixed(stop: str) -> str:
    """A run of anything but ``stop`` that has letters and also digits or marks."""
    return f"(?=[^{stop}]*[0-9!@#$%^*~?])(?=[^{stop}]*[A-Za-z])[^{stop}]{{{MIN_NAMED},}}+"


QUOTED, BARE = _mixed("\\s\"'"), _mixed("\\s\"'&,;<>(){}\\[\\]=:")
#: What is assigned to such a name, up to its quote or else the next separator. Mail addresses are none.
NAMED_VALUE = (
    f"(?<={ASSIGNED})(?![A-Za-z0-9_.+-]*@[A-Za-z0-9-]+[.])"
    f"((?<=[\"']){QUOTED}(?=[\"'])|{BARE}=*+(?![\"']?[A-Za-z0-9_+/-]))"
)
#: A value: such a one, or a long run of the characters of keys, with its padding. An equals sign before another value is none.
VALUE = f"{NAMED_VALUE}|[A-Za-z0-9_+/.-]{{{MIN_LENGTH},}}+(=++(?![\"']?[A-Za-z0-9_+/-]))?"
LONG_RUN = f"[A-Za-z0-9_+/.-]{{{MIN_LENGTH}}}"
#: What follows a key that a value is assigned to.
KEY_END = "^[\"']?[=:]+[\"']?[A-Za-z0-9_+/-]"
MARK = "[secret]"


def candidates(documents: DataFrame, id_column: str = "doc_id") -> DataFrame:
    """One row per suspicious value of every whole text: ``id``, ``position``, ``part``, ``name``, ``value``, neighbours.

    ``position`` counts words between blanks. A word can hold several values (minified JSON, URLs,
    connection strings): ``part`` counts them, ``name`` is what stands before a value in its word,
    back to the nearest key, and ``rest`` starts with what follows it. Null and empty texts have none.
    """
    text = F.coalesce("text", F.lit(""))
    for c in WHITE[:-1]:
        text = F.replace(text, F.lit(c), F.lit(" "))
    words = documents.select(F.col(f"`{id_column}`").alias("id"), F.split(text, " ").alias("words"))

    def before(i: Column) -> Column:
        return F.concat_ws(" ", F.get("words", i - 2), F.get("words", i - 1))

    def with_name(w: Column, i: Column) -> Column:
        """The word; after a credential's name and an assignment, with a short name of its own in front."""
        assigned = before(i).rlike("[=:][\"']?$") & F.replace(before(i), F.lit(" "), F.lit("")).rlike(f"{ASSIGNED}$")
        return F.when(assigned, F.concat(F.lit("secret="), w)).otherwise(w)

    def suspicious(w: Column, i: Column) -> Column:
        long = (F.length(w) >= MIN_LENGTH) & w.rlike(LONG_RUN) & (w.rlike("[0-9]|^[^a-z]{16,}$") | w.rlike(NAMES) | before(i).rlike(NAMES))
        return (F.length(w) >= MIN_NAMED) & (long | with_name(w, i).rlike(NAMED_VALUE))

    found = words.select("id", "words", F.explode(
        F.filter(F.transform("words", lambda w, i: F.when(suspicious(w, i), F.struct(with_name(w, i).alias("word"), i.alias("position")))), lambda s: s.isNotNull())
    ).alias("c"))
    near = found.select(
        "id", "c.position", before(F.col("c.position")).alias("before"),
        F.coalesce(F.get("words", F.col("c.position") + 1), F.lit("")).alias("after"),
        # Only the surroundings of a value stay with it: a word can be as long as its text.
        F.regexp_extract_all("c.word", F.lit(VALUE), 0).alias("values"), F.split("c.word", VALUE, -1).alias("between"),
    )
    parts = F.transform("values", lambda v, i: F.struct(
        F.regexp_replace(v, "[.]+$", "").alias("value"),
        F.substring(F.concat_ws("", F.get("values", i - 1), F.get("between", i)), -64, 64).alias("name"),
        F.substring(F.concat_ws("", F.get("between", i + 1), F.get("values", i + 1)), 1, 4).alias("rest"),
    ))
    each = near.select("id", "position", F.substring("before", -200, 200).alias("before"), F.substring("after", 1, 200).alias("after"), F.posexplode(parts).alias("part", "v"))
    return each.select(
        "id", "position", "part", "before", "after", "v.value", F.regexp_extract("v.name", "(//)?[A-Za-z0-9_.-]*[^A-Za-z0-9]*$", 0).alias("name"), "v.rest"
    ).where((F.length("value") >= MIN_LENGTH) | (F.length("value") >= MIN_NAMED) & F.col("name").rlike(f"{ASSIGNED}$"))


def _named() -> Column:
    """Whether the key that a value is assigned to is one of a credential; a key in its own word comes first."""
    return F.col("name").rlike(NAMES) | (~F.col("name").rlike("[=:]") & F.col("before").rlike(NAMES) & F.col("before").rlike("[=:]$"))


def known_formats() -> Column:
    """1 for words in a format that only credentials have, 0 for plain numbers, ids, hosts, addresses and keys, else null."""
    value, name, rest = F.col("value"), F.col("name"), F.col("rest")
    issued = value.rlike("^(AKIA|ASIA)[0-9A-Z]{16}$|^gh[pousr]_[A-Za-z0-9]{36}$|^xox[abps]-[0-9A-Za-z-]{10,}$|^sk_live_[0-9A-Za-z]{16,}$")
    login = name.rlike("//[^/:@]*:$") & rest.startswith("@")
    key = rest.rlike(KEY_END)
    # Without digits, only a quoted literal is surely no variable or prose.
    literal = name.rlike("[\"']$") & rest.rlike("^[\"']") & ~value.rlike("[./]")
    plain = value.rlike("^[0-9./-]+$|^[0-9a-f]{8}(-[0-9a-f]{4}){3}-[0-9a-f]{12}$|^[A-Z]+$|^/*([A-Za-z0-9_-]+[./])+[a-z]{2,}$")
    address = rest.startswith("@") | name.endswith("@")
    return F.when(issued | login | ~key & _named() & (value.rlike("[0-9]") | literal), 1).when(plain | address | key & ~value.rlike("[0-9]"), 0)


def _features(rows: DataFrame, dictionary: list[str]) -> tuple[DataFrame, list[str]]:
    value, n = F.col("value"), F.length("value").cast("double")
    runs = value
    for kind, one in (("[0-9]+", "0"), ("[a-z]+", "a"), ("[A-Z]+", "A")):
        runs = F.regexp_replace(runs, kind, one)
    left = F.aggregate(F.array(*map(F.lit, dictionary or [" "])), F.lower("value"), lambda v, w: F.replace(v, w, F.lit("")))
    columns = {
        "f_length": n,
        "f_transitions": F.length(runs) / n,
        "f_digits": F.length(F.regexp_replace("value", "[^0-9]", "")) / n,
        "f_capitals": F.length(F.regexp_replace("value", "[^A-Z]", "")) / n,
        "f_hex": F.length(F.regexp_replace("value", "[^0-9a-f]", "")) / n,
        "f_dictionary": 1 - F.length(left) / n,
        "f_path": (value.contains("/") | value.rlike("[a-z][.][a-z]")).cast("double"),
        "f_named": (F.col("name").rlike(NAMES) | ~F.col("name").rlike("[=:]") & F.col("before").rlike(NAMES)).cast("double"),
        "f_assigned": (F.col("name").rlike("[=:]") | F.col("before").rlike("[=:]$")).cast("double"),
        "f_key": F.col("rest").rlike(KEY_END).cast("double"),
    }
    return rows.select("*", *(c.alias(k) for k, c in columns.items())), list(columns)


def scan(documents: DataFrame, findings: Column | None = None, threshold: float = 0.5, id_column: str = "doc_id") -> DataFrame:
    """Candidates with the forest's ``probability`` of being a secret and the verdict ``secret``.

    ``findings`` labels candidates 1, 0 or null from their columns; default: ``known_formats``.
    The dictionary is the commonest short words next to candidates. Without findings of both
    labels there is nothing to learn, and a candidate's own label decides (null: no secret).
    """
    found = stored(candidates(documents, id_column), "secret-candidates")
    near = found.select(F.lower("after").alias("w")).where(F.col("w").rlike("^[^0-9=:]{3,8}$")).groupBy("w").count()
    dictionary = [r["w"] for r in near.orderBy(F.desc("count"), "w").limit(DICTIONARY).collect()]
    featured, names = _features(found.withColumn("label", (known_formats() if findings is None else findings).cast("double")), dictionary)
    rows = stored(VectorAssembler(inputCols=names, outputCol="features").transform(featured).drop(*names), "secret-features")
    turn = F.xxhash64("id", "position", "part")
    parts = [rows.where(F.col("label") == y).orderBy(turn).limit(MAX_LABELLED) for y in (0, 1)]
    training = stored(parts[0].union(parts[1]).select("features", "label"), "secret-findings")
    if training.select("label").distinct().count() < 2:
        scored = rows.withColumn("probability", F.coalesce("label", F.lit(0.0)))
    else:
        model = RandomForestClassifier(numTrees=20, maxDepth=6, seed=7, probabilityCol="chances").fit(training)
        scored = model.transform(rows).withColumn("probability", vector_to_array("chances")[1])
    return scored.select("id", "position", "part", "value", "before", "label", "probability", (F.col("probability") >= threshold).alias("secret"))


def document_secrets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every candidate secret in ``documents``: where it is, how it starts, and how likely it is one."""
    found = scan(read(spark, tables_dir, "documents"))
    return found.select(
        F.col("id").alias("doc_id"), "position", "part", F.substring("value", 1, 4).alias("starts_with"),
        F.length("value").alias("length"), "probability", "secret",
    )


def without_secrets(documents: DataFrame, id_column: str = "doc_id") -> DataFrame:
    """``documents`` with every secret in ``text`` replaced by ``[secret]``; no row is dropped."""
    key, values = free_name(documents, "id"), free_name(documents, "secrets")
    found = scan(documents, id_column=id_column).where("secret").groupBy(F.col("id").alias(key)).agg(
        # Longest first, so that no secret is cut by another one inside it.
        F.sort_array(F.collect_set(F.struct(F.length("value"), F.col("value").alias("value"))), asc=False)["value"].alias(values)
    )
    joined = documents.join(found, F.col(f"`{id_column}`") == F.col(key), "left")
    clean = F.aggregate(F.coalesce(values, F.array().cast("array<string>")), F.col("text"), lambda t, v: F.replace(t, v, F.lit(MARK)))
    return joined.select(*((clean.alias(c) if c == "text" else F.col(f"`{c}`")) for c in documents.columns))
