"""Secrets in text: long strings that a random forest, trained on labelled findings, believes.

Any run of 16 or more letters, digits and ``+/_-`` is a candidate, with the ``=``
that pad its end.  In ``NAME=value`` the name is one of the words before the value.
A key block with its BEGIN and END lines is one candidate, and so is a shorter value that is
set as a password.  Most candidates are harmless: hashes, numbers, names, certificates, long
words.  The forest judges each by its length, its characters and how often their kind changes,
how much of it dictionary words cover, the file's path and the words before it.

The dictionary is counted from all texts: up to DICTIONARY_WORDS words found in most of them.

Cases: a null or empty text has no candidates.  A null path counts as an ordinary one.  Without
any dictionary word, frequent letter pairs alone tell what reads like words.  Input columns
named ``start``, ``end``, ``probability`` or ``is_secret`` are replaced.
"""

from __future__ import annotations

import hashlib
import math
import re
from collections import Counter

import pyarrow as pa
from pyspark.ml.classification import RandomForestClassificationModel, RandomForestClassifier
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import DataFrame, SparkSession, functions as F, types as T

from cardwatch.sources.tables import Workspace, bound_batches, read_table

CANDIDATE = re.compile(r"[A-Za-z0-9+/_-]{16,}(?:={1,2}(?![A-Za-z0-9+/_=-]))?")
KEY_BLOCK = re.compile(r"-----BEGIN ([A-Z0-9 ]+)-----((?:[^-]|-(?!----))*+)-----END [A-Z0-9 ]+-----")
PASSWORD = re.compile(r"""(?:passw(?:or)?d|pwd|passphrase)["']? ?[=:] ?["']?([^\s"'<>,;]{8,15})(?![^\s"'<>,;])""", re.I)
DICTIONARY_WORDS = 20_000
WORD_LENGTHS = range(4, 16)
SECRET_WORDS = re.compile(r"token|secret|passw|pwd|api.?key|access.?key|private|auth|bearer|credential", re.I)
HARMLESS_WORDS = re.compile(r"sha\d*|md5|commit|checksum|digest|hash|uuid|isbn|serial|order|card|account|file|version|etag|certificate|public", re.I)
EXAMPLE_PATH = re.compile(r"test|example|sample|fixture|docs?/", re.I)
# Frequent letter pairs of English, French, German and Spanish.
PAIRS = frozenset("th he in er an re on at en nd ti es or te of ed is it al ar st to nt ng se ha as ou io le ve co me de hi "
                  "ri ro ic ne ea ra ce li ch ll be ma si om ur ie ge ei un au la qu ue os do ta da no es".split())
FINDINGS = T.ArrayType(T.StructType([
    T.StructField("start", T.IntegerType()), T.StructField("end", T.IntegerType()),
    T.StructField("measures", T.ArrayType(T.DoubleType()))]))


def dictionary(docs: DataFrame, size: int = DICTIONARY_WORDS) -> frozenset[str]:
    """The words of 4 to 15 letters that stand in most texts, at least in two: ``size`` of them at most.

    Words are taken in whole levels, each of about equally common words, from the top until
    the next level no longer fits.
    """
    words = F.array_distinct(F.regexp_extract_all(F.lower("text"), F.lit(r"(?<!\pL)\pL{4,15}(?!\pL)"), F.lit(0)))
    counts = docs.select(F.explode(words).alias("word")).groupBy("word").count().where("count > 1")
    with Workspace(docs.sparkSession, "dictionary") as work:
        leveled = work.save(counts.select("word", F.floor(16 * F.log2("count")).alias("level")))
        # Counts are below 2 ** 63, so there are about a thousand levels at most.
        room, lowest = size, None
        for row in sorted(leveled.groupBy("level").count().collect(), reverse=True):
            room -= row["count"]
            if room < 0:
                break
            lowest = row["level"]
        if lowest is None:
            return frozenset()
        return frozenset(row["word"] for row in leveled.where(F.col("level") >= lowest).select("word").collect())


def covered(lower: str, words: frozenset[str]) -> float:
    """The share of characters in dictionary words, the longest at each place taken first."""
    at = total = 0
    while words and at <= len(lower) - WORD_LENGTHS[0]:
        size = next((n for n in reversed(WORD_LENGTHS) if lower[at:at + n] in words and at + n <= len(lower)), 0)
        total += size
        at += size or 1
    return total / len(lower)


def measures(found: str, before: str, path: str, words: frozenset[str] = frozenset()) -> list[float]:
    """What the forest judges a candidate by."""
    n = len(found)
    kinds = ["0" if c.isdigit() else "a" if c.islower() else "A" if c.isupper() else "-" for c in found]
    counts, kind = Counter(found), Counter(kinds)
    lower = found.lower()
    return [float(n), kind["0"] / n, kind["A"] / n, kind["-"] / n,
            sum(a != b for a, b in zip(kinds, kinds[1:], strict=False)) / (n - 1),
            -sum(k / n * math.log2(k / n) for k in counts.values()),
            sum(lower[k:k + 2] in PAIRS for k in range(n - 1)) / (n - 1), covered(lower, words),
            float(bool(SECRET_WORDS.search(before))), float(bool(HARMLESS_WORDS.search(before))),
            float(bool(EXAMPLE_PATH.search(path)))]


def candidates(text: str, path: str, words: frozenset[str] = frozenset()) -> list[dict]:
    """Start, end and measures of each candidate; positions are code points."""
    found, free = [], 0
    blocks = [(*m.span(), "".join(m[2].split()) or "-" * 5, m[1]) for m in KEY_BLOCK.finditer(text)]
    values = [(*m.span(1), m[1], "") for m in PASSWORD.finditer(text)]
    others = [(*m.span(), m[0], "") for m in CANDIDATE.finditer(text)]
    # Where candidates overlap, the one that starts first stays, a key block before its lines.
    for start, end, value, title in sorted(blocks + values + others, key=lambda c: (c[0], -c[1])):
        if start >= free:
            before = f"{text[max(0, start - 30):start]} {title}"
            found.append({"start": start, "end": end, "measures": measures(value, before, path, words)})
            free = end
    return found


def labelled_findings(known: frozenset[str] = frozenset()) -> list[tuple[int, list[float]]]:
    """A small training table: label (1 secret) and measures, given the dictionary.

    The strings are made up, from digests of a counter, and set in typical surroundings.
    """
    secret = ['token = "{hex40}"', "api_key: {mixed32}", "password={mixed20}", 'secret "{hex32}"', "Authorization: Bearer {mixed40}",
              "aws access key {upper20}", "private_key={mixed64}", "TOKEN = \"{HEX40}\"", "credentials {mixed24}", "auth {hex64}",
              "token={hex40}", "aws access key {akia}", "aws_access_key_id={akia}", "password={letters20}", 'secret = "{letters32}"',
              "api_key: {letters40}", "auth {LETTERS24}",
              "password={mixed12}", "pwd: {mixed9}", 'passwd = "{mixed15}"', "passphrase: {letters14}",
              "-----BEGIN RSA PRIVATE KEY-----\n{block}\n-----END RSA PRIVATE KEY-----",
              "-----BEGIN PRIVATE KEY-----\n{block}\n-----END PRIVATE KEY-----"]
    harmless = ["commit {hex40}", "sha256 {hex64}", "card {digits16}", "the {digits16} of", "order {digits20}", "md5 {hex32}",
                "see {words}-2024", "file {words}_01", "checksum {mixed44}", "the {digits18}", "and {words}/{words}/v2", "uuid {hex32}",
                "commit={hex40}", "the {joined} of", "import {snake}", "password = {snake}", "token={joined}", "export {SNAKE}=1",
                "secret: {words}", "private {Camel}", "checksum {letters32}", "hash={letters40}",
                "password: {word}", "passwd={word}s", "pwd = {Word}", "password: {known}", "the {knowns} of", "token={knowns}",
                "-----BEGIN CERTIFICATE-----\n{block}\n-----END CERTIFICATE-----",
                "-----BEGIN PUBLIC KEY-----\n{block}\n-----END PUBLIC KEY-----"]
    frequent = sorted(w for w in known if 8 <= len(w) <= 12) or ["customer", "training", "document", "reference"]
    rows = []
    for k in range(12):
        seed = hashlib.sha512(str(k).encode()).hexdigest()
        mixed = re.sub("[^A-Za-z0-9]", "", "".join(chr(33 + int(seed[i:i + 2], 16) % 90) for i in range(0, 128, 2)) * 3)
        digits = str(int(seed, 16))
        words = ["customer", "training", "document", "reference", "interest", "nation", "section", "other"]
        parts = {f"hex{n}": seed[:n] for n in (32, 40, 64)} | {f"mixed{n}": mixed[:n] for n in (9, 12, 15, 20, 24, 32, 40, 44, 64)}
        parts |= {f"digits{n}": digits[:n] for n in (16, 18, 20)} | {"HEX40": seed[:40].upper(), "upper20": seed[:20].upper()}
        letters = "".join(chr((65, 97)[int(seed[i], 16) % 2] + int(seed[i:i + 3], 16) % 26) for i in range(0, 120, 3))
        parts |= {f"letters{n}": letters[:n] for n in (14, 20, 32, 40)} | {"LETTERS24": letters[:24].upper(), "akia": "AKIA" + letters[-16:].upper()}
        three = [words[(k + i) % 8] for i in range(3)]
        parts |= {"words": "-".join(three), "joined": "".join(three), "snake": "_".join(three), "SNAKE": "_".join(three).upper(),
                  "Camel": "".join(map(str.capitalize, three))}
        some = [frequent[(k * 37 + i * 101) % len(frequent)] for i in range(3)]
        parts |= {"known": some[0], "knowns": "".join(some), "word": words[k % 4], "Word": words[k % 4].capitalize(),
                  "block": "\n".join([mixed[:64]] * (4 + k))}
        path = ("src/app.py", "docs/guide.md", "")[k % 3]
        rows += [(label, c["measures"]) for label, texts in ((1, secret), (0, harmless)) for t in texts
                 for c in candidates(t.format(**parts), path, known)]
    return rows


def train(spark: SparkSession, findings: list[tuple[int, list[float]]] | None = None) -> RandomForestClassificationModel:
    """A forest of 30 trees over labelled findings (label, measures)."""
    table = spark.createDataFrame(findings or labelled_findings(), "label int, measures array<double>")
    forest = RandomForestClassifier(numTrees=30, maxDepth=6, seed=7, featuresCol="features", labelCol="label")
    return forest.fit(table.select("label", array_to_vector("measures").alias("features")).coalesce(1))


def secrets(docs: DataFrame, model: RandomForestClassificationModel | None = None,
            words: frozenset[str] | None = None) -> DataFrame:
    """Candidates in docs (text and, if present, path): the other columns, start, end, probability, is_secret.

    Give a stored model together with the dictionary that it was trained with.
    """
    bound_batches(docs.sparkSession)
    words = dictionary(docs) if words is None else words
    known = docs.sparkSession.sparkContext.broadcast(words)

    @F.arrow_udf(FINDINGS)
    def find(texts: pa.Array, paths: pa.Array) -> pa.Array:
        out = [candidates(t.as_py() or "", p.as_py() or "", known.value) for t, p in zip(texts, paths, strict=True)]
        return pa.array(out, pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32()),
                                                 ("measures", pa.list_(pa.float64()))])))

    path = F.col("path") if "path" in docs.columns else F.lit(None).cast("string")
    others = [c for c in docs.columns if c not in ("text", "start", "end", "probability", "is_secret")]
    found = docs.withColumn("_found", find("text", path)).select(*others, F.inline_outer("_found")).where("start is not null")
    judged = (model or train(docs.sparkSession, labelled_findings(words))).transform(found.withColumn("features", array_to_vector("measures")))
    return judged.select(*others, "start", "end", vector_to_array("probability")[1].alias("probability"),
                         (F.col("prediction") == 1).alias("is_secret"))


def document_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """All candidates in the documents, judged."""
    return secrets(read_table(spark, data_dir, "documents").select("doc_id", "text"))
