"""Feature transforms: frequency dictionaries, tiers, bins, one-hot,
embeddings, principal axes, row ids and feature arrays."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tarmac.operators.joins import join_small
from tarmac.operators.ranking import ordered_position, tier_of_rank


def frequency_dictionary(df: DataFrame, columns: Sequence[str], by: Sequence[str] = (),
                         fill: str | None = None) -> DataFrame:
    """Rank each column's values by frequency: ``by..., column_name, value, n_rows, rank``.

    rank is 0-based: count descending, then value ascending (byte order).
    With ``fill``, null values are counted as that text.  Values are
    partially aggregated before the shuffle, so hot values cost nothing extra.
    Global ranking (no ``by``) uses a distributed sort; per-group ranking a
    window over each group's (already aggregated) dictionary.
    """
    def val(c):
        v = F.col(c).cast("string")
        return (F.coalesce(v, F.lit(fill)) if fill is not None else v).alias(c)

    long = (df.select(*by, *[val(c) for c in columns])
            .unpivot(list(by), list(columns), "column_name", "value")
            .groupBy(*by, "column_name", "value").agg(F.count(F.lit(1)).alias("n_rows")))
    order = [F.desc("n_rows"), F.asc("value")]
    if by:
        w = Window.partitionBy(*by, "column_name").orderBy(*order)
        ranked = long.withColumn("rank", (F.row_number().over(w) - 1).cast("int"))
    else:
        ranked = ordered_position(long, ["column_name"], order, "rank")
    return ranked.select(*by, "column_name", "value", "n_rows", "rank")


def frequency_ranks_so_far(df: DataFrame, columns: Sequence[str], period: str, periods: Sequence[int], top: int,
                           fill: str) -> DataFrame:
    """``frequency_dictionary`` as it stood at the start of each of ``periods``, its ``top`` values only.

    Returns ``period, column_name, value, n_rows, rank``, counting the rows of all earlier periods; null counts as
    ``fill``.  Each value's count is carried from one of its periods to the next, so rows are counted once."""
    text = df.select(period, *[F.coalesce(F.col(c).cast("string"), F.lit(fill)).alias(c) for c in columns])
    counts = text.unpivot([period], list(columns), "column_name", "value").groupBy(period, "column_name", "value").agg(F.count(F.lit(1)).alias("n"))
    in_time = Window.partitionBy("column_name", "value").orderBy(period)
    held = counts.select("column_name", "value", F.sum("n").over(in_time).alias("n_rows"), F.col(period).alias("_from"),
                         F.lead(period).over(in_time).alias("_to"))
    starts = F.filter(F.array(*[F.lit(p) for p in periods]),
                      lambda p: (p > F.col("_from")) & (F.col("_to").isNull() | (p <= F.col("_to"))))
    so_far = held.select("column_name", "value", "n_rows", F.explode(starts).alias(period))
    ranking = Window.partitionBy(period, "column_name").orderBy(F.desc("n_rows"), F.asc("value"))
    return so_far.withColumn("rank", F.row_number().over(ranking) - 1).where(F.col("rank") < top)


def nominal(col: Column, name: str, n_values: int) -> Column:
    """Attach ML nominal-attribute metadata, so assemblers and trees treat the
    column as a category with ``n_values`` levels."""
    meta = {"ml_attr": {"type": "nominal", "name": name, "ord": True,
                        "vals": [str(float(i)) for i in range(n_values)]}}
    return col.alias(name, metadata=meta)


def apply_dictionary(df: DataFrame, dictionary: DataFrame, column: str, out: str,
                     by: Sequence[str] = (), splits: Sequence[float] | None = None,
                     fill: str | None = None, drop_source: bool = True) -> DataFrame:
    """Replace ``column`` by its rank (or, with ``splits``, its tier) from ``dictionary``.

    A value absent from the dictionary gets a null rank, or the last tier.  With
    ``splits`` only values ranked below the last finite cut are joined (every
    other value lands in the last tier anyway), so the joined table holds at
    most that many rows per group and column."""
    d = dictionary.where(F.col("column_name") == column)
    if splits is not None:
        d = d.where(F.col("rank") < F.lit(splits[-2]))
    d = d.select(*by, F.col("value").alias("_key"), F.col("rank").alias("_rank"))
    key = F.col(column).cast("string")
    if fill is not None:
        key = F.coalesce(key, F.lit(fill))
    keyed = df.withColumn("_key", key)
    # Without groups, ranks are unique, so the last finite cut also bounds the rows left.
    bound = int(splits[-2]) if splits is not None and not by else None
    joined = join_small(keyed, d, [*by, "_key"], how="left", bound=bound)
    if splits is not None:
        value = nominal(tier_of_rank(F.col("_rank"), splits), out, len(splits) - 1)
    else:
        value = F.col("_rank").cast("double").alias(out)
    cols = [F.col(c) for c in df.columns if not (drop_source and c == column)]
    return joined.select(*cols, value)


def bucketize(df: DataFrame, column: str, splits: Sequence[float], out: str) -> DataFrame:
    """Bin a number into half-open ``[lo, hi)`` bins; null stays null."""
    from pyspark.ml.feature import Bucketizer

    tmp = f"_{column}_d"
    b = Bucketizer(splits=list(splits), inputCol=tmp, outputCol=out, handleInvalid="keep")
    staged = df.withColumn(tmp, F.col(column).cast("double"))
    # handleInvalid="keep" would put null into an extra bin; keep null as null instead.
    res = b.transform(staged)
    return res.withColumn(out, F.when(F.col(tmp).isNotNull(), F.col(out))).drop(tmp)


def one_hot_encode(df: DataFrame, columns: Sequence[str], suffix: str = "_OneHotEncoder") -> DataFrame:
    """Index each text column by frequency (ties alphabetical) and one-hot encode it,
    the last category becoming all zeros.  Rows with a null in any of the
    columns are skipped.  Only the source and helper columns are removed."""
    from pyspark.ml.feature import OneHotEncoder

    indexed, idx, _ = _frequency_indexed(df, columns)
    enc = OneHotEncoder(inputCols=idx, outputCols=[c + suffix for c in columns], dropLast=True).fit(indexed)
    return enc.transform(indexed).drop(*idx, *columns)


def one_hot_positions(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """The vectors of ``one_hot_encode`` as two numbers each: ``<column>_size``, and
    ``<column>_position`` of the one (null for the last category, which has none)."""
    indexed, idx, sizes = _frequency_indexed(df, columns)
    for c, i, n in zip(columns, idx, sizes):
        indexed = (indexed.withColumn(f"{c}_size", F.lit(n - 1))
                   .withColumn(f"{c}_position", F.when(F.col(i) < n - 1, F.col(i)).cast("int")))
    return indexed.drop(*idx, *columns)


def _frequency_indexed(df: DataFrame, columns: Sequence[str]) -> tuple[DataFrame, list[str], list[int]]:
    """Rows without a null in ``columns``, with their frequency ranks; these columns' names; distinct values."""
    from pyspark.ml.feature import StringIndexer

    idx = [f"_{c}_idx" for c in columns]
    kept = df.dropna(subset=list(columns))
    indexer = StringIndexer(inputCols=list(columns), outputCols=idx,
                            stringOrderType="frequencyDesc", handleInvalid="skip").fit(kept)
    return indexer.transform(kept), idx, [len(labels) for labels in indexer.labelsArray]


def row_ids(df: DataFrame, name: str = "row_id") -> DataFrame:
    """A unique 64-bit id per row (not consecutive, not stable between runs)."""
    return df.withColumn(name, F.monotonically_increasing_id())


def feature_array(columns: Sequence[str]) -> Column:
    """The columns as an array of doubles; a null feature fails the job."""
    parts = [F.when(F.col(c).isNotNull(), F.col(c).cast("double"))
             .otherwise(F.raise_error(F.lit(f"null feature {c}")).cast("double")) for c in columns]
    return F.array(*parts)


def principal_axes(df: DataFrame, columns: Sequence[str], k: int = 2) -> list[list[float]]:
    """Unit eigenvectors of the columns' covariance matrix for the k largest
    eigenvalues, each turned so its largest-magnitude coefficient is positive.

    The covariance is a distributed tree aggregate (Spark ML PCA); only the
    small d x k matrix reaches the driver."""
    from pyspark.ml.feature import PCA, VectorAssembler

    vec = VectorAssembler(inputCols=list(columns), outputCol="_x").transform(
        df.select(*[F.col(c).cast("double") for c in columns]))
    model = PCA(k=k, inputCol="_x", outputCol="_pc").fit(vec)
    pc = model.pc.toArray()
    axes = []
    for j in range(k):
        axis = [float(v) for v in pc[:, j]]
        big = max(range(len(axis)), key=lambda i: abs(axis[i]))
        if axis[big] < 0:
            axis = [-v for v in axis]
        axes.append(axis)
    return axes


def project(columns: Sequence[str], axis: Sequence[float]) -> Column:
    """Dot product of the (uncentred) columns with an axis, as a codegen expression."""
    expr = F.lit(0.0)
    for c, w in zip(columns, axis):
        expr = expr + F.col(c).cast("double") * F.lit(float(w))
    return expr


def category_embeddings(df: DataFrame, columns: Sequence[str], size: int = 5, seed: int = 7,
                        min_count: int = 1) -> DataFrame:
    """Word2Vec embeddings of categorical values, each row a sentence of its
    values prefixed by the column name (``Origin=XH7``).  Returns
    ``column_name, value, embedding``."""
    from pyspark.ml.feature import Word2Vec
    from pyspark.ml.functions import vector_to_array

    tokens = F.filter(F.array(*[F.concat(F.lit(c + "="), F.col(c).cast("string")) for c in columns]),
                      lambda t: t.isNotNull())
    sentences = df.select(tokens.alias("sentence")).where(F.size("sentence") > 0)
    # Train on as many partitions as the cluster has task slots, not one task.
    parts = max(1, df.sparkSession.sparkContext.defaultParallelism)
    model = Word2Vec(vectorSize=size, minCount=min_count, seed=seed, inputCol="sentence",
                     outputCol="_emb", numPartitions=parts).fit(sentences)
    vecs = model.getVectors()
    parts = F.split(F.col("word"), "=", 2)
    return vecs.select(parts[0].alias("column_name"), parts[1].alias("value"),
                       vector_to_array("vector").alias("embedding"))
