"""Quality rules for documents, as strict as their host is bad.

Two rules hold everywhere: a document of fewer than 20 words fails, and so does one of which more
than 30 % of the words stand in repeated eight-word runs.  Two more, on symbols and on repeated
lines, are only signs of trouble: a table or a poem breaks them too.  How far a document may go there
depends on how many of its host's documents break any of the rules: on a flawless host twice as far
as the rule says, as far where half of them do, and less where most do.  A host's rates of failure
are shrunk towards those of all hosts by a beta prior fitted to them, so a few bad documents do not
condemn a small host.

Everything is built from Spark's own column functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tarmac.sources.storage import scratch_path
from tarmac.sources.tables import read_table

SPACES = " \t\n\x0b\f\r"
RUN = 8
#: Signs of trouble: the column counted, the column it is measured by, and the most of it that is fine.
SIGNS = {"symbols": ("n_symbols", "n_words", 0.1), "lines": ("n_dup_lines", "n_lines", 0.3)}
#: How many times the most that is fine a document of a flawless host may have.
LENIENCE = 2.0


def _base_failed() -> Column:
    return (F.col("n_words") < 20) | (100 * F.col("n_repeat_words") > 30 * F.col("n_words"))


def _covered(positions: Column) -> Column:
    """Words inside the runs that begin at the given ascending positions."""
    start = F.struct(F.lit(0).alias("words"), F.lit(0).alias("to"))
    return F.aggregate(positions, start, lambda seen, at: F.struct(
        (seen["words"] + at + RUN - F.greatest(at, seen["to"])).alias("words"), (at + RUN).alias("to")), lambda seen: seen["words"])


def text_counts(docs: DataFrame, keep: list[str]) -> DataFrame:
    """The columns ``keep`` and, for every whole ``text`` (null has no words): ``n_words``,
    ``word_chars`` (characters in words), ``n_symbols``, ``n_lines`` (with a word), ``n_dup_lines``
    (equal to an earlier one) and ``n_repeat_words`` (in eight-word runs that the text has twice)."""
    # Each step names arrays that the next reads more than once, so that none is built again per element.
    text = F.btrim(F.coalesce("text", F.lit("")), F.lit(SPACES))
    words = F.when(text == "", F.array().cast("array<string>")).otherwise(F.split(text, r"[\x20\x09-\x0D]+"))
    lines = F.filter(F.split(F.coalesce("text", F.lit("")), "\n"), lambda line: F.btrim(line, F.lit(SPACES)) != "")
    cut = docs.select(*keep, words.alias("_words"), lines.alias("_lines"),
                      F.length(F.regexp_replace(F.coalesce("text", F.lit("")), r"[^#*$%&|<>]+", "")).alias("_symbols"))
    counted = cut.select(
        *keep, F.size("_words").cast("long").alias("n_words"), F.length(F.array_join("_words", "")).cast("long").alias("word_chars"),
        F.col("_symbols").cast("long").alias("n_symbols"), F.size("_lines").cast("long").alias("n_lines"),
        (F.size("_lines") - F.size(F.array_distinct("_lines"))).cast("long").alias("n_dup_lines"),
        F.transform("_words", lambda word: F.xxhash64(word)).alias("_words"))
    numbers = ["n_words", "word_chars", "n_symbols", "n_lines", "n_dup_lines"]
    runs = F.when(F.size("_words") >= RUN, F.transform(F.sequence(F.lit(1), F.size("_words") - RUN + 1), lambda i: F.xxhash64(F.slice("_words", i, RUN))))
    hashed = counted.select(*keep, *numbers, runs.alias("_runs"))
    placed = hashed.select(*keep, *numbers, F.when(
        F.size(F.array_distinct("_runs")) < F.size("_runs"),
        F.sort_array(F.transform("_runs", lambda run, at: F.struct(run.alias("run"), at.alias("at"))))).alias("_sorted"))
    beside = lambda i, step: F.get("_sorted", i + step)["run"]
    twice = F.filter("_sorted", lambda x, i: F.coalesce(x["run"] == beside(i, -1), F.lit(False)) | F.coalesce(x["run"] == beside(i, 1), F.lit(False)))
    again = F.coalesce(_covered(F.sort_array(F.transform(twice, lambda x: x["at"]))), F.lit(0))
    return placed.select(*keep, *numbers, again.cast("long").alias("n_repeat_words"))


def host_rates(counts: DataFrame, host: str) -> DataFrame:
    """Per host, the shrunk shares of documents that fail the rules for all (``base_rate``) and that show each sign of trouble.

    The beta prior has the mean of the hosts' own rates, and of their variance what chance alone does not
    explain: rates of few documents scatter even where all hosts are alike.  Where nothing is left, or every
    host has a single document, so that the two can't be told apart, every host gets the mean."""
    broken = {"base": _base_failed(), **{name: F.col(part) > most * F.col(whole) for name, (part, whole, most) in SIGNS.items()}}
    shown = {name: F.avg(failed.cast("double")) for name, failed in broken.items()}
    hosts = counts.groupBy(host).agg(F.count("*").alias("docs"), *(rate.alias(name) for name, rate in shown.items()))
    prior = hosts.agg(*(x for name in shown for x in (F.avg(name).alias(f"{name}_mean"), F.var_samp(name).alias(f"{name}_var"))), F.avg(1 / F.col("docs")).alias("chance")).first()
    rates = []
    for name in shown:
        mean, var = prior[f"{name}_mean"] or 0.0, prior[f"{name}_var"] or 0.0
        chance = prior["chance"] or 1.0
        # The variance is mean * (1 - mean) * (apart + (1 - apart) * chance), and the prior counts for 1 / apart - 1 documents.
        apart = (var / (mean * (1 - mean)) - chance) / (1 - chance) if var and chance < 1 else 0.0
        weight = max(0.0, 1 / apart - 1) if apart > 0 else None
        rates.append((F.lit(mean) if weight is None else (F.col(name) * F.col("docs") + mean * weight) / (F.col("docs") + weight)).alias(f"{name}_rate"))
    return hosts.select(F.col(host).alias("_host"), *rates)


def judged(docs: DataFrame, host: str = "source", lenience: float = LENIENCE) -> DataFrame:
    """Counts and verdict for every row of ``docs`` (``doc_id``, ``text`` and the ``host`` column).

    ``base_failed`` is what the rules for all say; ``kept`` is false then, and where a document has more
    of a sign of trouble than is fine, times ``lenience``, times the share of its host's documents that
    break no rule.  A null or blank text has no words
    and fails.  Rows without a host form one host.  Repeated rows are judged alike and all count."""
    path = scratch_path(docs.sparkSession, "quality")
    named = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col(host).alias("_site"), "text")
    text_counts(named, ["doc_id", "_site"]).write.parquet(path)
    counts = docs.sparkSession.read.parquet(path)
    failed, trouble, allowed = _base_failed(), F.lit(False), F.lit(lenience)
    for name in ("base", *SIGNS):
        allowed *= 1 - F.col(f"{name}_rate")
    for part, whole, most in SIGNS.values():
        trouble |= F.col(part) > most * allowed * F.col(whole)
    return counts.join(host_rates(counts, "_site"), F.col("_site").eqNullSafe(F.col("_host")), "left").select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
        failed.alias("base_failed"), (~failed & ~trouble).alias("kept"))


def judged_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Quality of every row of ``documents``, with ``source`` as the host."""
    return judged(read_table(spark, folder, "documents"))
