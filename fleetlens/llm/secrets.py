"""Credentials left in texts, with a random forest that removes false positives.

Any long run of key-like characters is a candidate, and so is whatever is
assigned to a credential word, however short.  Most are not secrets: checksums,
commit ids, paths, placeholders, long words.  A forest trained on
labelled findings tells them apart by length, character transitions, share of
dictionary words, signs of a path, and the neighbouring words.  Everything
runs as DataFrame and Spark ML operations.
"""

from __future__ import annotations

from pyspark.ml import PipelineModel, Transformer
from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetlens.llm.quality import words
from fleetlens.session import shared_dir

CANDIDATE = r"[A-Za-z0-9+/_-]{16,}={0,2}"
# Key prefixes by which services mark what they issue.
ISSUED = "^(AKIA|ASIA|AIza|gh[oprsu]_|github_pat_|glpat-|sk_live_|xox[abp]-|eyJ)"
CREDENTIAL_WORDS = "token|secret|passw|pwd|api.?key|access.?key|private.?key|credential|auth|bearer"
HARMLESS_WORDS = "commit|checksum|sha1|sha256|md5|digest|uuid|guid|revision|isbn|etag|build|hash|example|sample"
# A value of six signs and more at the end of a text, assigned to a credential word.
ASSIGNED = rf"(?i)(?:{CREDENTIAL_WORDS})[\w-]*[\"']?\s*[:=]+\s*[\"'`]?([^\s\"'`:=][^\s\"'`]{{5,}}?)[\"'`,;.)]*$"
# Words of three letters and more that make up this share of all words count as
# dictionary words.  That is a few ten thousand at most, and the same words for
# a small and a large part of one corpus.
DICTIONARY_SHARE = 2e-5
# Labelled findings learnt from, taken in hash order.
MAX_LABELLED = 20_000
MIN_PROBABILITY = 0.5
FEATURES = ["chars", "changes", "digits", "capitals", "vowel_steps", "variety", "hexadecimal", "dictionary",
            "path", "assigned", "quoted", "issued", "credential_words", "harmless_words"]
FINDING = ["before", "word", "value", "after"]


def candidates(docs: DataFrame, keys: list[str], text: str = "text") -> DataFrame:
    """Every candidate of every text: keys, before (three words), word, value, after (one word)."""
    w = F.col("_w")

    def around(i: Column) -> Column:
        before = F.concat_ws(" ", *[F.get(w, i - k) for k in (3, 2, 1)])
        return F.struct(before.alias("before"), F.get(w, i).alias("word"),
                        F.coalesce(F.get(w, i + 1), F.lit("")).alias("after"), ending(i).alias("ending"))

    def ending(i: Column) -> Column:
        return F.concat_ws(" ", F.get(w, i - 2), F.get(w, i - 1), F.get(w, i))

    def holds(i: Column) -> Column:
        near = F.get(w, i).rlike("[:=]") | F.coalesce(F.get(w, i - 1).rlike("[:=]$"), F.lit(False))
        return F.get(w, i).rlike(CANDIDATE) | F.when(near, ending(i).rlike(ASSIGNED)).otherwise(False)
    places = F.filter(F.sequence(F.lit(0), F.size(w) - 1), holds)
    values = F.array_distinct(F.array_append(F.regexp_extract_all("word", F.lit(CANDIDATE), F.lit(0)),
                                             F.regexp_extract("ending", ASSIGNED, 1)))
    return (docs.filter(F.col(text).rlike(CANDIDATE) | F.col(text).rlike(rf"(?i)(?:{CREDENTIAL_WORDS})[\w-]*[\"']?\s*[:=]"))
            .select(*keys, words(F.col(text)).alias("_w")).select(*keys, F.explode(F.transform(places, around)).alias("_f"))
            .select(*keys, "_f.*").withColumn("value", F.explode(values)).filter("value != ''").select(*keys, *FINDING))


def common_words(docs: DataFrame, text: str = "text", share: float = DICTIONARY_SHARE) -> DataFrame:
    """Words that make up at least ``share`` of the corpus; counted once and kept in the shared folder."""
    shared_dir(docs.sparkSession)
    counts = (docs.select(F.explode(F.split(F.lower(text), r"[^\p{L}]+")).alias("part")).filter(F.length("part") >= 3)
              .groupBy("part").count().checkpoint())
    total = counts.agg(F.sum("count")).first()[0] or 0
    return counts.filter(F.col("count") >= share * total).select("part").checkpoint()


def describe(findings: DataFrame, dictionary: DataFrame) -> DataFrame:
    """Distinct findings with the forest's features."""
    keys = findings.columns
    parts = F.transform(F.regexp_extract_all("value", F.lit("[A-Z]?[a-z]{2,}|[A-Z]{3,}"), F.lit(0)), F.lower)
    covered = (findings.select(*keys, F.explode_outer(parts).alias("part"))
               .join(F.broadcast(dictionary.withColumn("known", F.length("part"))), "part", "left")
               .groupBy(*keys).agg(F.coalesce(F.sum("known"), F.lit(0)).alias("known")))
    n = F.length("value")
    near = F.lower(F.concat_ws(" ", "before", F.expr("substring(word, 1, instr(word, value) - 1)")))

    def share(pattern: str, of="value"):
        return F.regexp_count(of, F.lit(pattern)) / n
    steps = "(?<=[a-z])(?=[^a-z])|(?<=[A-Z])(?=[^A-Z])|(?<=[0-9])(?=[^0-9])"
    features = {
        "chars": n, "changes": share(steps), "digits": share("[0-9]"), "capitals": share("[A-Z]"),
        "vowel_steps": share("(?<=[aeiou])(?=[^aeiou])", F.lower("value")),
        "variety": F.size(F.array_distinct(F.split("value", ""))) / n,
        "hexadecimal": F.col("value").rlike("^([0-9a-f-]+|[0-9A-F-]+)$"), "dictionary": F.col("known") / n,
        "path": F.col("word").rlike(r"://|^[\"'(]*[/~.]|/.*/|\.[a-z]{2,4}\W*$"), "assigned": near.rlike("[=:]\\W*$"),
        "quoted": near.rlike("[\"'`]$"), "issued": F.col("value").rlike(ISSUED), "credential_words": near.rlike(CREDENTIAL_WORDS),
        "harmless_words": near.rlike(HARMLESS_WORDS)}
    return covered.withColumns({k: v.cast("double") for k, v in features.items()}).drop("known")


def train_forest(labelled: DataFrame, dictionary: DataFrame, max_labelled: int = MAX_LABELLED) -> Transformer | None:
    """Fit the forest on labelled findings (before, word, value, after, is_secret); None if there are none."""
    some = (labelled.select(*FINDING, F.col("is_secret").cast("double").alias("is_secret")).dropna()
            .orderBy(F.xxhash64(*FINDING), *FINDING, "is_secret").limit(max_labelled))
    described = describe(some, dictionary).checkpoint()
    if described.isEmpty():
        return None
    assemble = VectorAssembler(inputCols=FEATURES, outputCol="features")
    forest = RandomForestClassifier(labelCol="is_secret", numTrees=40, maxDepth=8, seed=7)
    # Training passes over its rows many times.
    return PipelineModel([assemble, forest.fit(assemble.transform(described))])


def find_secrets(docs: DataFrame, forest: Transformer | None, dictionary: DataFrame, id_col: str = "doc_id",
                 text: str = "text", min_probability: float = MIN_PROBABILITY) -> DataFrame:
    """Distinct findings that the forest takes for secrets: (id, text_hash, before, word, value, after, probability).

    A null or empty text has none, and without a forest nothing is found.
    Repeated rows share their findings.  Further columns are not read.
    """
    found = describe(candidates(docs.select(id_col, F.xxhash64(text).alias("text_hash"), text),
                                [id_col, "text_hash"], text), dictionary)
    if forest is None:
        return found.limit(0).select(id_col, "text_hash", *FINDING, F.lit(0.0).alias("probability"))
    return (forest.transform(found).withColumn("probability", vector_to_array("probability")[1])
            .filter(F.col("probability") >= min_probability)
            .select(id_col, "text_hash", *FINDING, "probability"))


def redact_secrets(docs: DataFrame, secrets: DataFrame, id_col: str = "doc_id", text: str = "text",
                   mask: str = "[secret]") -> DataFrame:
    """The same documents with every found secret replaced by ``mask``, longest first.

    All rows and columns stay, whatever they are called; rows that repeat an id
    are told apart by their text.
    """
    values = (secrets.groupBy(F.col(id_col).alias("_id"), F.col("text_hash").alias("_hash"))
              .agg(F.collect_set(F.struct((-F.length("value")).alias("n"), "value")).alias("_secrets")))
    cleaned = F.aggregate(F.sort_array("_secrets"), F.col(text), lambda t, s: F.replace(t, s["value"], F.lit(mask)))
    return (docs.join(values, F.col(id_col).eqNullSafe(F.col("_id")) & (F.xxhash64(text) == F.col("_hash")), "left")
            .withColumn(text, F.when(F.col("_secrets").isNull(), F.col(text)).otherwise(cleaned))
            .select(*docs.columns))


def example_findings(docs: DataFrame, id_col: str = "doc_id", text: str = "text", texts: int = 1500) -> DataFrame:
    """Labelled findings to train on: made-up keys and harmless look-alikes among the corpus's own words.

    Built from at most ``texts`` documents, taken in hash order.  Keys have the
    shapes in which services issue them; look-alikes are checksums, ids, paths,
    placeholders and the long words of those documents.
    """
    # The ids are chosen first, so that only these texts are moved.
    ids = docs.filter(F.col(text).isNotNull()).select(F.col(id_col).alias("i")).dropna().distinct().orderBy(F.xxhash64("i"), "i").limit(texts)
    some = (docs.select(F.col(id_col).alias("i"), F.col(text).alias("t")).dropna().join(F.broadcast(ids), "i", "left_semi")
            .dropDuplicates(["i"]))
    own = (candidates(some, ["i"], "t").filter(F.col("value").rlike("^[A-Za-z]+$"))
           .select(F.lit(0).alias("is_secret"), *FINDING))
    # The first words of each text surround and spell what is made up.
    shared_dir(docs.sparkSession)
    some = some.select("i", F.slice(words(F.col("t")), 1, 6).alias("w")).checkpoint()

    def first(n: int, start: int = 1) -> Column:
        return F.slice("w", start, n)

    def sha(k):
        return F.sha2(F.concat_ws("/", F.col("i").cast("string"), F.lit(str(k))), 512)

    def mixed(k, n):
        return F.substring(F.translate(F.base64(F.unhex(sha(k))), "+/=", "aZ7"), 1, n)

    def some_of(value, k, least, most):
        return F.substr(value, F.lit(1), least + F.pmod(F.xxhash64("i", F.lit(k)), F.lit(most - least + 1)).cast("int"))
    plain = F.lower(F.regexp_replace(F.get("w", 1), "[^A-Za-z]", ""))
    hex40, hex32 = F.substring(sha(1), 1, 40), F.substring(sha(2), 1, 32)
    uuid = F.regexp_replace(hex32, "(.{8})(.{4})(.{4})(.{4})(.{12})", "$1-$2-$3-$4-$5")
    long_word = F.regexp_replace(F.array_join(first(5, 2), ""), "[^A-Za-z]", "")
    slug = F.lower(F.regexp_replace(F.array_join(first(5), "-"), "[^A-Za-z-]", ""))
    made = [  # text before the value, value, text after it, whether it is a secret
        ('token = "', hex40, '"', 1), ("TOKEN = \"", F.upper(hex40), '"!!', 1), ("api_key=", hex32, "", 1),
        ("secret: ", mixed(3, 40), "", 1), ("aws_access_key_id = ", F.concat(F.lit("AKIA"), F.upper(mixed(4, 16))), "", 1),
        ("Authorization: Bearer ", mixed(5, 64), "", 1), ('password = "', mixed(6, 20), '"', 1),
        ("password=", some_of(sha(10), 10, 8, 40), "", 1), ("password = \"", some_of(mixed(11, 40), 11, 8, 32), '"', 1),
        ("passwd: ", F.concat(some_of(mixed(12, 12), 12, 4, 8), F.lit("!"), some_of(sha(13), 13, 3, 6)), "", 1),
        ("secret=", some_of(sha(14), 14, 12, 64), "", 1), ("pwd=", some_of(mixed(15, 24), 15, 8, 20), "", 1),
        ("", F.concat(F.lit("AKIA"), F.upper(mixed(16, 16))), "", 1), ("", F.concat(F.lit("AKIA"), F.upper(mixed(17, 16))), ".", 1),
        ("", F.concat(F.lit("ghp_"), mixed(18, 36)), "", 1), ("key ", F.concat(F.lit("sk_live_"), mixed(19, 24)), ",", 1),
        ("auth ", F.concat(F.lit("ghp_"), mixed(7, 36)), ".", 1), ("access-key '", mixed(8, 24), "'", 1),
        ("commit ", hex40, "", 0), ("sha256: ", F.substring(sha(9), 1, 64), "", 0), ("md5 checksum = ", hex32, "", 0),
        ("uuid: ", uuid, "", 0), ("revision = \"", hex40, '"', 0), ("https://host.example/files/", hex32, ".html", 0),
        ("token = ", F.lit("xxxxxxxxxxxxxxxxxxxxxxxx"), "", 0), ("password = ", F.lit("your_password_here"), "", 0),
        ("/usr/share/", slug, "/index.html", 0), ("the ", long_word, ",", 0), ("", F.substring(long_word, 1, 17), "", 0),
        ("serial ", F.upper(mixed(20, 20)), "", 0), ("", F.upper(long_word), "", 0), ("password: ", plain, "", 0), ("secret = ", plain, ",", 0),
        ("", F.substr(F.conv(F.substring(sha(21), 1, 15), 16, 10), F.lit(1), F.lit(16)), "", 0), ("token ", long_word, "", 0), ("number ", F.rpad(F.col("i").cast("string"), 20, "0"), "", 0), ("", slug, "", 0)]
    rows = [F.struct(F.concat(F.lit(b), v, F.lit(a)).alias("line"), v.alias("made"), F.lit(s).alias("is_secret")) for b, v, a, s in made]
    lead, tail = F.array_join(first(3), " "), F.array_join(first(2, 4), " ")
    lines = some.select(lead.alias("lead"), tail.alias("tail"), F.explode(F.array(*rows)).alias("m")).select(
        F.concat_ws(" ", "lead", "m.line", "tail").alias("line"), "m.made", "m.is_secret")
    found = candidates(lines, ["made", "is_secret"], "line").filter("is_secret = 0 or value = made").drop("made")
    return found.unionByName(own).dropDuplicates(FINDING)
