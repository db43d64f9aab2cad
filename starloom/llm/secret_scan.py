"""Finding credentials in text, with a random forest against false positives.

A pattern picks the candidates: every value that follows a secret's name and = or :, in
English, German, French or Spanish, the password in an address, and long runs of the
characters that keys are made of, with a digit among them or an issuer's mark before
them. Most such runs are harmless: checksums, account and order numbers, paths,
identifiers; and a name may be followed by a placeholder or prose. A random forest tells
them apart by their length, how often letters, digits and cases follow each other, how
much of them dictionary words cover, and the path and words around them. It learns from
labelled findings. Each place of a value is judged by its own surroundings; one that
looks like a credential's makes the value one.

The pattern is the costly part, so texts are searched once: rows and their candidates go
to a table in the shared folder, and only rows with candidates are joined with what the
forest decides. Everything runs on DataFrame functions.
"""

from __future__ import annotations

import re

from pyspark.ml import PipelineModel
from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.session import scratch_dir

# How some issuers begin their keys.
ISSUED = r"(?:AKIA|ASIA|AIza|ghp_|gho_|glpat-|sk_live_|xoxb-|xoxp-)"
CONTEXT = 40

# Names that stand before a secret. The short ones are also the end of other words.
_PASSWORD = r"(?:pass(?:word|wort|wd|phrase|code)|pwd|kennwort|mot de passe|mdp|contrase[ñÑn]a|(?:(?<![a-z])|(?-i:(?<=[a-z])(?=[A-Z])))pass)"
_FOREIGN_KEY = r"(?:(?:api|zugangs|geheim).?schl(?:[üÜ]|ue)ssel|cl[éÉe] (?:secr[èÈe]te|d.acc[èÈe]s|api)|clave (?:secreta|de acceso|api)|jeton)"
_NAME = rf"(?:{_PASSWORD}|{_FOREIGN_KEY}|secret(?:.?key)?|token|(?:api|access|private).?key|credentials?|(?:(?<![a-z])|(?-i:(?<=[a-z])(?=[A-Z])))auth(?:orization)?|bearer)[_-]?[0-9]{{0,4}}"
_SET = r"[\"'\]]{0,2}\s*+[=:]+>?\s*+"
# After a name may come more of them, as where a section is named before its entries.
# The letters that names begin with come first, as a quick test at every character.
_LABEL = rf"(?i:(?=[abcgjkmpstz]){_NAME}{_SET}(?:[\w.-]{{0,40}}?{_NAME}{_SET})*+(?:(?:bearer|basic)\s++)?)[\"']?"
# In an address, the password stands between the user's name and @.
_USER = r"://[^\s:/@]{0,60}+:"
_IN_ADDRESS = r"""[^\s/@"'<>]++(?=@)"""
# A labelled value ends at its closing quote, or at white space and the marks before it.
_LABELLED = rf"""(?![\w+.-]++{_USER}{_IN_ADDRESS})(?:(?<=")(?:\\.|[^"\\\n])++(?=")|(?<=')(?:\\.|[^'\\\n])++(?=')|(?!["'])\S*[^\s.,;)\]}}>"'])"""
_RUN = r"[A-Za-z0-9+/_-]"
_RUN_START = rf"(?<!{_RUN})(?={_RUN}{{16}})(?=[A-Za-z+/_-]*+[0-9]|{ISSUED})(?!(?i:{_RUN}*?{_NAME}{_SET}))"
# The empty groups are set after a user's name and after a label; \1 and \2 match only then.
_START = rf"(?:{_USER}(?={_IN_ADDRESS})()|{_LABEL}()|{_RUN_START})"
_VALUE = rf"(?:\1{_IN_ADDRESS}|\2{_LABELLED}|{_RUN}++)"
CANDIDATE = f"(?s){_START}{_VALUE}"
# The same with groups: what stands before, the value, what stands after.
_IN_CONTEXT = rf"(?s){_START}(?<=(^.{{0,{CONTEXT - 1}}}|.{{{CONTEXT}}}))({_VALUE})(?=(.{{0,{CONTEXT}}}))"

# Words that people build identifiers, paths and placeholders from.
DICTIONARY = (
    "account address admin archive backup base batch book build cache chapter check class client cloud code commit config copy count "
    "country customer data date default demo detail document download draft email entry error event example export figure file final "
    "folder group home image import index info input invoice item john lang level library list local login main manual market media member "
    "message model month name network note number object office order output page part path people phone photo place price print "
    "product profile project public query record release report request result sample section server service session site source "
    "stage start state status storage street student style summary system table team temp test text time title token total update "
    "upload user value version video view week work world year"
).split()
# What stands in place of a secret, or begins a sentence or an expression.
_PLACEHOLDERS = (
    "none null nil true false yes no on off required optional missing invalid incorrect wrong expired empty unset unknown string str text int bool "
    "forgotten forgot changed reset updated sent saved stored protected vergessen geändert erforderlich oublié modifié requis olvidada cambiada requerida "
    "example placeholder hidden redacted masked a an the this that your my our is it to for of in and or please enter see use must at if not he she we you"
).split()
_PLACEHOLDER = rf"^(?i:{'|'.join(_PLACEHOLDERS)}|x+|[*._-]+|<[\w -]*>?|\[[\w -]*\]?|[a-z_.]+\(.*|(?:process|os|settings|config|env|self|request)\..*)$|^\$?\{{|^\$\(|^\$[A-Z_]+$|^%[A-Z_]+%$"
# Names that stand before a secret, and before other long strings.
_SECRET_NAME = rf"(?i){_NAME}\W*(?:(?:bearer|basic)\s+)?$"
_PASSWORD_NAME = rf"(?i){_PASSWORD}[_-]?[0-9]{{0,4}}\W*$"
_OTHER_NAME = r"(?i)(commit|revision|sha-?\d*|md5|checksum|digest|hash|uuid|guid|id|order|invoice|phone|card|account|isbn|version|iban|konto|compte|cuenta)\W*$"
# An international bank account number: country, check digits, then mostly digits.
_ACCOUNT = r"^[A-Z]{2}[0-9]{2}[A-Z]{0,4}[0-9]{8,}[A-Z]?[0-9]*$"

FEATURES = ["length", "issued", "digits", "upper", "lower", "kind_changes", "case_changes", "variety", "words", "slashes", "symbols", "in_path", "assigned", "secret_name", "password_name", "other_name", "placeholder", "spaced", "in_address", "account"]


def _suspect(text: str) -> Column:
    return F.coalesce(F.regexp_like(text, F.lit(CANDIDATE)), F.lit(False))


def _candidates(text: str) -> Column:
    """Every place of every candidate as (before, value, after); null if there is none."""
    groups = [F.regexp_extract_all(text, F.lit(_IN_CONTEXT), F.lit(i)) for i in (3, 4, 5)]
    return F.when(_suspect(text), F.arrays_zip(*groups).cast("array<struct<before: string, value: string, after: string>>"))


def _features(found: DataFrame) -> DataFrame:
    value, length = F.col("value"), F.length("value")
    share = lambda pattern: F.regexp_count(value, F.lit(pattern)) / length
    covered = F.length(F.regexp_replace(F.lower(value), "|".join(sorted(DICTIONARY, key=len, reverse=True)), ""))
    flag = lambda condition: F.coalesce(condition, F.lit(False)).cast("double")
    columns = {
        "length": F.least(length, F.lit(100)).cast("double"),
        "issued": flag(value.rlike(f"^{ISSUED}")),
        "digits": share("[0-9]"),
        "upper": share("[A-Z]"),
        "lower": share("[a-z]"),
        "kind_changes": share("[A-Za-z](?=[0-9])|[0-9](?=[A-Za-z])"),
        "case_changes": share("[a-z](?=[A-Z])|[A-Z](?=[a-z])"),
        "variety": F.size(F.array_distinct(F.split(value, ""))) / F.least(length, F.lit(40)),
        "words": 1 - covered / length,
        "slashes": share("[/_-]"),
        "symbols": share("[^A-Za-z0-9/_-]"),
        "in_path": flag(F.col("before").rlike(r"[./\\:]$") | F.col("after").rlike(r"^\.\w")),
        "assigned": flag(F.col("before").rlike("[=:]\\s*[\"']?$")),
        "secret_name": flag(F.col("before").rlike(_SECRET_NAME)),
        "password_name": flag(F.col("before").rlike(_PASSWORD_NAME)),
        "other_name": flag(F.col("before").rlike(_OTHER_NAME)),
        "placeholder": flag(value.rlike(_PLACEHOLDER)),
        "spaced": flag(F.col("before").rlike(r":\s+$")),
        "in_address": flag(F.col("before").rlike(r"[\w/]:$") & F.col("after").startswith("@")),
        "account": flag(value.rlike(_ACCOUNT)),
    }
    return found.withColumns(columns)


def example_findings(spark: SparkSession, rows: int = 7500) -> DataFrame:
    """(key, text, secret): labelled lines to start from where a team has none of its own.

    The credentials are made up from hashes of row numbers; none was ever valid.
    """
    hexes = F.concat(F.sha2(F.concat(F.lit("a"), F.col("id")), 256), F.sha2(F.concat(F.lit("b"), F.col("id")), 256))
    mixed = F.regexp_replace(F.base64(F.unhex(hexes)), "[+/=]", "")
    word = F.element_at(F.array(*map(F.lit, DICTIONARY)), (F.pmod(F.xxhash64("id"), F.lit(len(DICTIONARY))) + 1).cast("int"))
    other = F.element_at(F.array(*map(F.lit, DICTIONARY)), (F.pmod(F.xxhash64("id", F.lit(1)), F.lit(len(DICTIONARY))) + 1).cast("int"))
    part = lambda text, first, size: F.substring(text, first, size)
    digits = F.translate(hexes, "abcdef", "012345")
    letters = F.translate(F.lower(mixed), "0123456789", "ghijklmnop")
    some = (F.pmod(F.xxhash64("id", F.lit(2)), F.lit(20)) + 5).cast("int")
    nothing = F.element_at(F.array(*map(F.lit, _PLACEHOLDERS)), (F.pmod(F.xxhash64("id", F.lit(3)), F.lit(len(_PLACEHOLDERS))) + 1).cast("int"))
    lines = [
        (1, word, " AKIA", part(F.upper(mixed), 1, 16), " ", other),
        (1, word, " AKIA", part(F.translate(F.upper(mixed), "0123456789", "ABCDEFGHIJ"), 1, 16), " ", other),
        (1, word, " ", part(F.upper(mixed), 1, 20), " ", other),
        (1, word, ' token = "', part(hexes, 1, 40), '" ', other),
        (1, "password=", part(hexes, 1, 18), " ", word),
        (1, "api_key: ", part(mixed, 1, 32), " ", other),
        (1, word, "_secret='", part(mixed, 1, 40), "'"),
        (1, "Authorization: Bearer ", part(mixed, 1, 64)),
        (1, "password=", part(letters, F.lit(1), some), " ", word),
        (1, "Password: ", part(letters, F.lit(1), some), " ", other),
        (1, "password: ", word, other, " ", word),
        (1, "passwd=", word),
        (1, "pwd=", part(mixed, 1, 4), "&", part(mixed, 5, 3), "! ", other),
        (1, 'password: "', word, " ", part(letters, 1, 5), " ", other, '"'),
        (1, word, "_token: '", part(mixed, F.lit(1), some), "'"),
        (1, "secret_key = ", part(letters, 1, 24), " ", other),
        (1, "api_key=", part(letters, F.lit(1), some + 8)),
        (1, "token: ", part(letters, F.lit(1), some + 8), " ", word),
        (1, word, "://", other, ":", part(letters, F.lit(1), some), "@", word, ".example.com/", other),
        (1, word, "://", other, ":", part(mixed, F.lit(1), some), "@", word, ":5432/", other),
        (1, word, "://", other, ":", word, part(digits, 1, 3), "@", word),
        (0, word, "://", other, ":", nothing, "@", word, ".example.com/", other),
        (0, word, "://", other, ":${", F.upper(word), "_PASSWORD}@", word),
        (0, "IBAN ", F.translate(part(hexes, 1, 2), "0123456789abcdef", "DEFRESGBITNLATCH"), part(digits, 3, 20), " ", other),
        (0, word, ": ", F.translate(part(hexes, 1, 2), "0123456789abcdef", "DEFRESGBITNLATCH"), part(digits, 3, 22), " ", other),
        (0, "password: ", nothing, " ", other),
        (0, "password=", nothing),
        (0, word, " token: ", nothing, " ", word),
        (0, 'password="${', F.upper(word), '_PASSWORD}"'),
        (0, "the secret: ", word, " ", other),
        (0, "token: ", other, " ", word),
        (0, "token: ", part(digits, 1, 3), " ", word),
        (0, "commit ", part(hexes, 1, 40), " ", other),
        (0, word, " sha256:", part(hexes, 1, 64)),
        (0, "id ", part(hexes, 1, 8), "-", part(hexes, 9, 4), "-", part(hexes, 13, 4), "-", part(hexes, 17, 4), "-", part(hexes, 21, 12)),
        (0, word, " ", part(digits, 1, 16), " ", other),
        (0, "order ", part(digits, 1, 18), " ", other),
        (0, "see /home/", word, "/", part(digits, 1, 4), "/", other, "_report_", part(digits, 5, 2), ".txt"),
        (0, "use ", word, "_", other, "_example_", part(digits, 1, 4), " here"),
        (0, "https://www.example.com/", word, "/", other, "-", word, "-", part(digits, 1, 6), ".html"),
    ]
    texts = F.array(*[F.concat(*[F.lit(x) for x in line[1:]]) for line in lines])
    secret = F.array(*[F.lit(line[0]) for line in lines])
    kind = (F.col("id") % len(lines) + 1).cast("int")
    return spark.range(rows).select(F.col("id").alias("key"), F.element_at(texts, kind).alias("text"), F.element_at(secret, kind).alias("secret"))


def train(labelled: DataFrame, trees: int = 30, depth: int = 8, seed: int = 7) -> PipelineModel:
    """Learn from labelled findings: (key, text, secret), each text with its candidates,
    which are secrets (1) or not (0). Both kinds must be there."""
    found = _features(labelled.select(F.col("secret").cast("double").alias("secret"), F.inline(_candidates("text"))))
    assembler = VectorAssembler(inputCols=FEATURES, outputCol="features")
    forest = RandomForestClassifier(labelCol="secret", numTrees=trees, maxDepth=depth, seed=seed).fit(assembler.transform(found))
    return PipelineModel([assembler, forest])


def _search(docs: DataFrame, key: str, text: str) -> DataFrame:
    """(document, key, digest, found): each row as one column, and its candidates. The
    digest of the text tells rows with equal keys apart."""
    folder = scratch_dir(docs.sparkSession, "candidates")
    rows = docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("document"), F.col(key).alias("key"), F.xxhash64(text).alias("digest"), _candidates(text).alias("found"))
    rows.write.parquet(folder)
    return docs.sparkSession.read.schema(rows.schema).parquet(folder)


def _with_secrets(searched: DataFrame, model: PipelineModel, threshold: float) -> DataFrame:
    """The rows with candidates and ``secrets``, an array of (value, chance), null if none."""
    some = searched.where("found is not null")
    scored = model.transform(_features(some.select("key", "digest", F.inline("found")))).withColumn("chance", vector_to_array("probability")[1])
    values = scored.groupBy("key", "digest", "value").agg(F.max("chance").alias("chance")).where(F.col("chance") >= threshold)
    secrets = values.groupBy("key", "digest").agg(F.collect_list(F.struct("value", "chance")).alias("secrets")).alias("s")
    same = F.col("d.key").eqNullSafe(F.col("s.key")) & (F.col("d.digest") == F.col("s.digest"))
    return some.alias("d").join(secrets, same, "left").select("document", "secrets")


def _exactly(value: Column) -> Column:
    """A pattern for the places of a value; a short one is not looked for inside words."""
    quoted = F.concat(F.lit(r"\Q"), F.replace(value, F.lit(r"\E"), F.lit(r"\E\\E\Q")), F.lit(r"\E"))
    return F.when(F.length(value) >= 16, quoted).otherwise(F.concat(F.lit("(?<![A-Za-z0-9])"), quoted, F.lit("(?![A-Za-z0-9])")))


def _places(text: Column, value: Column) -> Column:
    """Where a value stands in a text, counted from 1."""
    gaps = F.transform(F.split(text, _exactly(value), -1), lambda gap: F.length(gap).cast("int"))
    start = F.struct(F.lit(1).alias("next"), F.array().cast("array<int>").alias("places"))

    def step(so_far: Column, gap: Column) -> Column:
        place = so_far["next"] + gap
        return F.struct((place + F.length(value)).alias("next"), F.concat(so_far["places"], F.array(place)).alias("places"))

    return F.aggregate(F.slice(gaps, F.lit(1), F.size(gaps) - 1), start, step, lambda end: end["places"])


def find_secrets(docs: DataFrame, key: str, text: str, model: PipelineModel, threshold: float = 0.5) -> DataFrame:
    """(key, value, start, chance) of every place of what the forest holds for secrets.

    A null text has none. The chance of a value is the highest of its places in the text.
    """
    suspects = docs.select(F.col(key).alias("key"), F.col(text).alias("text")).where(_suspect("text"))
    found = _with_secrets(_search(suspects, "key", "text"), model, threshold).select("document.*", F.inline("secrets"))
    return found.select("key", "value", F.explode(_places(F.col("text"), F.col("value"))).alias("start"), "chance")


def redact(docs: DataFrame, key: str, text: str, model: PipelineModel, mask: str = "[SECRET]") -> DataFrame:
    """The same rows with every place of every secret in ``text`` replaced by ``mask``.

    Other columns may have any names. Only rows with candidates are joined with findings.
    """
    searched = _search(docs, key, text)
    # Longest first, so that no secret is cut by a shorter one inside it.
    by_length = F.array_sort(F.col("secrets.value"), lambda a, b: (F.length(b) - F.length(a)).cast("int"))
    pattern = F.array_join(F.transform(by_length, _exactly), "|")
    old = F.col("document")[text]
    clean = F.coalesce(F.regexp_replace(old, pattern, F.lit(re.sub(r"([\\$])", r"\\\1", mask))), old)
    masked = _with_secrets(searched, model, 0.5).select(*[(clean if c == text else F.col("document")[c]).alias(c) for c in docs.columns])
    return searched.where("found is null").select("document.*").unionByName(masked)
