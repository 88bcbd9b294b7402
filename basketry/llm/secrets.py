"""Find credentials in texts, with a random forest that removes false findings.

Every long token with letters or digits that could be a key is a candidate, also with dots
inside, and so is any value after a word such as password, secret or token. The forest
judges it by its length, its kinds of characters and the changes between them, how much of
it dictionary words cover, the path of the text and the words around it. All of it runs as
DataFrame expressions and MLlib.
"""

from __future__ import annotations

from pyspark.ml.classification import RandomForestClassificationModel, RandomForestClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from basketry.functions.hashing import seeded_hash, unit_interval
from basketry.sources.tables import read_parquet, table_path

AROUND = 40
BEFORE = rf"(?<=(^.{{0,{AROUND - 1}}}|.{{{AROUND}}}))"
AFTER = rf"(?=(.{{0,{AROUND}}}))"
_SIGN = r"[A-Za-z0-9+/_=\-]"
_NAMED = r"(?:token|secret|passw(?:or)?d|passphrase|pwd|api.?key|access.?key|private.?key|credentials?|auth\w*|bearer)"
_GIVEN = r"""["']?\]?\s{0,4}(?:=>|:=|=|:|\s(?:is\s)?)\s{0,4}"""
_VALUE = r"""(?<=")[^"\r\n]+(?=")|(?<=')[^'\r\n]+(?=')|(?<=`)[^`\r\n]+(?=`)|[^\s"'`]\S*(?<![.,;:)\]}>"'`])"""
#: Places of candidates, each with the groups before, token and after: long runs, runs joined by dots, named values, and
#: passwords after a user name in an address or a command.
PLACES = (
    rf"(?s)(?<!{_SIGN})(?=[+/_=\-]{{0,80}}[A-Za-z0-9])(?={_SIGN}{{16}}){BEFORE}({_SIGN}+){AFTER}",
    rf"(?s)(?<![A-Za-z0-9+/_=.\-])(?=[A-Za-z0-9+/_=.\-]{{16}})(?={_SIGN}++\.{_SIGN}){BEFORE}({_SIGN}++(?:\.{_SIGN}++)++){AFTER}",
    rf"(?si){_NAMED}{_GIVEN}[\"'`]?{BEFORE}({_VALUE}){AFTER}",
    rf"""(?s)(?:://|\s-u ["']?)[^\s/:@"']{{1,40}}+:{BEFORE}([^\s@"'`]+){AFTER}""",
)

#: Words that make a token readable rather than random.
DICTIONARY = (
    "access account admin api app auth backup bucket build cache client cloud code commit config data default demo "
    "deploy dev digest doc dummy event example file files folder hash http image index item key lib license list local "
    "login main master model module name node number order page password path placeholder prod product project public "
    "release report request sample secret server service session source src staging storage style system table temp "
    "test text time token type update upload user value version video view web with work your"
).split()
ASSIGNED = rf"""(?i){_NAMED}{_GIVEN}["'`]?$|(://|\s-u ["']?)[^\s/:@"']+:$"""
HARMLESS = r"""(?i)(sha\d*|md5|commit|revision|digest|checksum|hash|uuid|guid|etag|id|isbn|phone|card|order|invoice)["']?\s*(=|:|#|\s)\s*["']?$"""
FINDINGS_EACH = 3  # practice findings for each chosen document
TEST_PATH = r"(?i)(^|[/_.\-])(tests?|examples?|samples?|fixtures?|mocks?|docs?)([/_.\-]|$)"


def candidates(docs: DataFrame, path: str | None = None) -> DataFrame:
    """One row for each place of a candidate in a text, with the characters around it; equal places count once."""
    part = lambda pattern, group: F.regexp_extract_all("text", F.lit(pattern), F.lit(group))
    names = ("before", "token", "after")
    found = lambda p: F.arrays_zip(*(part(p, k + 1).alias(n) for k, n in enumerate(names)))
    # most texts hold no candidate, and one search tells
    places = F.concat(*(F.when(F.col("text").rlike(p), found(p)).otherwise(F.array()) for p in PLACES))
    where = F.col(path) if path else F.lit(None).cast("string")
    rows = docs.select("doc_id", where.alias("path"), F.explode(F.array_distinct(places)).alias("place"))
    return rows.select("doc_id", "path", "place.*")


def _share(pattern: str) -> Column:
    return F.regexp_count("token", F.lit(pattern)) / F.length("token")


def features() -> dict[str, Column]:
    """What the forest sees of a candidate."""
    readable = F.regexp_replace(F.lower("token"), "|".join(sorted(DICTIONARY, key=lambda w: (-len(w), w))), "")
    flag = lambda column, pattern: F.coalesce(F.col(column).rlike(pattern).cast("double"), F.lit(0.0))
    return {
        "length": F.length("token").cast("double"),
        "digits": _share("[0-9]"),
        "capitals": _share("[A-Z]"),
        "hex": _share("[0-9a-f]"),
        "signs": _share(r"[+/_=\-]"),
        "dots": _share(r"\."),
        "other_signs": _share(r"[^A-Za-z0-9+/_=.\-]"),
        "called": F.col("token").rlike(r"[(\[{$<]").cast("double"),
        "digit_changes": _share("(?<=[0-9])[A-Za-z]|(?<=[A-Za-z])[0-9]"),
        "case_changes": _share("(?<=[a-z])[A-Z]|(?<=[A-Z])[a-z]"),
        "hard_pairs": _share("(?i)[bcdfghjklmnpqrstvwxz](?=[bcdfghjkmnpqvwxz])"),
        "dictionary": 1 - F.length(readable) / F.length("token"),
        "test_path": flag("path", TEST_PATH),
        "assigned": flag("before", ASSIGNED),
        "harmless": flag("before", HARMLESS),
        "quoted": (flag("before", """["'`]$""") + flag("after", """^["'`]""")) / 2,
    }


def _vectors(found: DataFrame) -> DataFrame:
    columns = features()
    rows = found.withColumns({f"_{k}": F.coalesce(v.cast("double"), F.lit(0.0)) for k, v in columns.items()})
    names = [f"_{k}" for k in columns]
    return VectorAssembler(inputCols=names, outputCol="_features").transform(rows).drop(*names)


def train(findings: DataFrame, trees: int = 24, depth: int = 7, seed: int = 3) -> RandomForestClassificationModel:
    """Fit the forest on labelled findings: ``token``, ``before``, ``after``, ``path`` and ``label`` (1: a secret)."""
    rows = _vectors(findings.where("token IS NOT NULL AND label IS NOT NULL")).select("_features", F.col("label").cast("double"))
    forest = RandomForestClassifier(
        featuresCol="_features", labelCol="label", numTrees=trees, maxDepth=depth, seed=seed, featureSubsetStrategy="sqrt"
    )
    return forest.fit(rows)


def practice_findings(docs: DataFrame, most: int = 4000, seed: int = 23) -> DataFrame:
    """Labelled findings for a corpus that has none: keys and look-alikes set into its own sentences.

    About ``most`` documents, chosen by a hash of ``doc_id``, give the words around a finding. Half the
    findings are random keys and passwords where programs and people keep them; the others are checksums,
    identifiers, card and phone numbers, addresses, file names, readable names, and the corpus's own words.
    Look-alikes stand in files of tests and examples more often than keys do. A few hundred findings have no words around
    them, so there is something to learn from even where no document has text.
    """
    total = docs.count()
    rows = docs.where((unit_interval(seeded_hash(seed, "doc_id")) < most / max(total, 1)) & F.col("text").isNotNull())
    bare = docs.sparkSession.range(-100, 0).select(F.col("id").alias("doc_id"), F.lit("").alias("text"))
    rows = rows.select(F.col("doc_id").cast("long").alias("doc_id"), "text").unionByName(bare)
    rows = rows.select("doc_id", "text", F.explode(F.sequence(F.lit(1), F.lit(FINDINGS_EACH))).alias("turn"))
    digest = F.sha2(F.concat_ws(":", F.lit(str(seed)), F.col("doc_id").cast("string"), F.col("turn").cast("string")), 512)
    mixed = F.regexp_replace(F.base64(F.unhex(digest)), r"\s", "")
    number = F.regexp_replace(F.translate(digest, "abcdef", "012345"), "^0", "4")
    word = lambda k: F.element_at(F.array(*map(F.lit, DICTIONARY)), (F.pmod(seeded_hash(seed + k, "doc_id", "turn"), F.lit(len(DICTIONARY))) + 1).cast("int"))
    letters = F.translate(mixed, "0123456789+/=", "qwxzjkvbgfhpt")
    own = lambda k: F.coalesce(F.nullif(F.try_element_at(F.split(F.substring("text", 30, 120), r"[^\p{L}]+", k + 2), F.lit(k)), F.lit("")), F.lit("and"))
    joined = F.substring(F.concat(F.regexp_replace(F.substring("text", 40, 60), "[^A-Za-z]", ""), word(2), word(3), word(4), word(5)), 1, 24)
    marked = F.concat(F.substring(mixed, 3, 4), F.lit("!"), F.substring(mixed, 9, 3), F.lit("@"), F.substring(mixed, 15, 2))
    chosen = F.concat(F.initcap(word(2)), F.translate(F.substring(digest, 1, 3), "abcdef", "012345"), F.lit("!"))
    claims = F.regexp_replace(F.base64(F.concat(F.lit('{"sub":"').cast("binary"), F.substring(digest, 1, 20).cast("binary"))), r"\s|=", "")
    kinds = [
        ("password = \"", marked, '"', 1),
        ("password: ", F.substring(mixed, 20, 10), "", 1),
        ("the password is ", chosen, "", 1),
        ("secret='", F.substring(letters, 1, 12), "'", 1),
        ("api_key = \"", F.substring(letters, 5, 28), '"', 1),
        ("", F.concat(F.lit("AKIA"), F.upper(F.substring(letters, 9, 16))), "", 1),
        ("", F.concat_ws(".", F.lit("SG"), F.substring(mixed, 1, 22), F.substring(mixed, 30, 43)), "", 1),
        ("", F.concat_ws(".", F.lit("eyJhbGciOiJIUzI1NiJ9"), claims, F.substring(mixed, 30, 43)), "", 1),
        ("", F.substring(mixed, 30, 43), "", 1),
        ("postgres://admin:", F.substring(mixed, 7, 9), "@db.local/main", 1),
        ("curl -u admin:", marked, " https://host", 1),
        ("https://host:", F.substring(number, 1, 4), "/index", 0),
        ("the password ", own(2), "", 0),
        ("secret ", own(3), "", 0),
        ("token: ", word(2), "", 0),
        ('password = "', F.concat_ws("_", F.lit("your"), word(3)), '"', 0),
        ("token = ", F.concat(word(2), F.lit("."), word(3), F.lit("()")), "", 0),
        ("", joined, "", 0),
        ("", F.upper(joined), "", 0),
        ("", F.concat(word(2), F.initcap(word(3)), F.initcap(word(4)), F.initcap(word(5))), "", 0),
        ("", F.concat(F.lit("www."), own(2), F.lit("-"), word(3), F.lit(".com/"), word(4)), "", 0),
        ("", F.concat(word(2), F.lit("_2021."), own(3), F.lit(".tar.gz")), "", 0),
        ('token = "', F.substring(digest, 1, 40), '"', 1),
        ("api_key: ", F.substring(mixed, 1, 32), "", 1),
        ("password='", F.substring(mixed, 5, 18), "'", 1),
        ("Authorization: Bearer ", F.substring(mixed, 1, 64), "", 1),
        ('secret = "', F.substring(digest, 9, 32), '"', 1),
        ("", F.concat(F.lit("AKIA"), F.upper(F.substring(digest, 3, 16))), "", 1),
        ("commit ", F.substring(digest, 1, 40), "", 0),
        ("sha256:", F.substring(digest, 1, 64), "", 0),
        ("", F.substring(number, 1, 16), "", 0),
        ("id: ", F.concat_ws("-", F.substring(digest, 1, 8), F.substring(digest, 9, 4), F.substring(digest, 13, 4), F.substring(digest, 17, 12)), "", 0),
        ("", F.concat_ws("/", word(2), word(3), F.concat(word(4), F.lit("_v2"))), "", 0),
        ('key = "', F.concat_ws("_", word(5), word(6), word(7), F.lit("01")), '"', 0),
    ]
    dice = F.pmod(seeded_hash(seed + 1, "doc_id", "turn"), F.lit(len(kinds)))
    pick = lambda part: F.element_at(F.array(*(x if isinstance(x, Column) else F.lit(x) for x in (k[part] for k in kinds))), (dice + 1).cast("int"))
    usual, trial = (F.array(*map(F.lit, names)) for names in (("src/app.py", "deploy/settings.env"), ("tests/keys.txt", "docs/example.md")))
    luck = unit_interval(seeded_hash(seed + 2, "doc_id", "turn"))
    place = F.when(luck < F.when(pick(3) == 1, 0.1).otherwise(0.4), trial).when(luck < 0.8, usual)
    return rows.select(
        place[F.pmod("doc_id", F.lit(2)).cast("int")].alias("path"),
        pick(1).alias("token"),
        F.concat(F.substring("text", 1, 24), F.lit(" "), pick(0)).alias("before"),
        F.concat(pick(2), F.lit(" "), F.substring("text", 25, 24)).alias("after"),
        pick(3).alias("label"),
    )


def scan(docs: DataFrame, forest: RandomForestClassificationModel, path: str | None = None, threshold: float = 0.5) -> DataFrame:
    """Judge every candidate of every whole text.

    ``docs`` has ``doc_id`` and ``text``, and may have a column with the path of each text. Returns ``doc_id``,
    ``token``, ``score`` (the share of trees that call it a secret, by their leaves) and ``secret``. A token that
    is repeated in a text gives one row, with the highest score of all its places; so does one in repeated rows. Null and
    empty texts, texts without a candidate, and an empty table give no row. Other columns are ignored.
    """
    judged = forest.transform(_vectors(candidates(docs, path)))
    score = F.max(vector_to_array("probability")[1]).alias("score")
    return judged.groupBy("doc_id", "token").agg(score).withColumn("secret", F.col("score") >= threshold)


def redact(docs: DataFrame, findings: DataFrame, mark: str = "[removed secret]") -> DataFrame:
    """Replace every confirmed secret in ``text``; all rows and columns stay, and ``doc_id`` may repeat.

    Longer secrets go first, since they may hold others. One under 16 characters is not replaced inside a longer word.
    """
    sized = F.struct(F.length("token").alias("size"), "token")
    tokens = findings.where("secret").groupBy(F.col("doc_id").alias("_id")).agg(F.collect_set(sized).alias("_tokens"))
    literal = lambda token: F.concat(F.lit(r"(?<![\p{L}\p{N}])\Q"), F.replace(token, F.lit(r"\E"), F.lit(r"\E\\E\Q")), F.lit(r"\E(?![\p{L}\p{N}])"))
    written = F.lit(mark.replace("\\", r"\\").replace("$", r"\$"))
    replaced = lambda text, x: F.when(x["size"] < 16, F.regexp_replace(text, literal(x["token"]), written)).otherwise(
        F.replace(text, x["token"], F.lit(mark))
    )
    cleaned = F.aggregate(F.sort_array("_tokens", asc=False), F.col("text"), replaced)
    rows = docs.join(tokens, F.col("doc_id") == F.col("_id"), "left")
    return rows.withColumn("text", F.when(F.col("_tokens").isNull(), F.col("text")).otherwise(cleaned)).select(*docs.columns)


def document_secrets(spark, folder: str) -> DataFrame:
    """Every candidate in ``documents`` and whether it is a secret."""
    docs = read_parquet(spark, table_path(folder, "documents"))
    return scan(docs, train(practice_findings(docs)), path="source")
