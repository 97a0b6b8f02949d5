"""Named corpus queries: each applies one operator to the whole ``documents`` table of a folder.

``documents`` holds ``doc_id`` and ``text``; ``labels`` holds ``doc_id``,
``quality`` and ``toxic`` (0 or 1) for some of them; ``benchmark`` holds the
test items whose text must not be trained on.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starcast.llm import bpe, decontaminate, language_model, line_templates, merkle, near_duplicates, passages, quality, quality_network, secret_scan, toxicity, unigram, whitening

TOXIC_THRESHOLD = 0.7
GOOD_THRESHOLD = 0.3


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def fold(id_column: str, folds: int) -> Column:
    """Stable fold of a row: CRC-32 of its id written as text, modulo the number of folds (-1 without an id)."""
    return F.coalesce(F.crc32(F.col(id_column).cast("string")) % folds, F.lit(-1))


def labelled_texts(documents: DataFrame, labels: DataFrame, label: str, training: Column | None = None) -> DataFrame:
    """Rows (id, text, label) of labelled documents; a document labelled twice counts with its highest label."""
    marked = labels if training is None else labels.filter(training)
    marked = marked.filter(F.col("doc_id").isNotNull()).groupBy(F.col("doc_id").alias("id")).agg(F.max(label).alias(label))
    return documents.select(F.col("doc_id").alias("id"), "text").join(marked, "id")


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity of every document, learned from the labelled documents of two folds out of three.

    Columns: doc_id, held_out (not learned from), score (0 to 1), predicted
    (1 from a score of 0.7 on).
    """
    documents = read_table(spark, data_dir, "documents")
    labelled = labelled_texts(documents, read_table(spark, data_dir, "labels"), "toxic", fold("doc_id", 3) != 1)
    model = toxicity.train(labelled, texts=documents.select(F.col("doc_id").alias("id"), "text"))
    scored = toxicity.score(documents, model)
    return scored.select("doc_id", (fold("doc_id", 3) == 1).alias("held_out"), F.col("toxicity").alias("score"), (F.col("toxicity") >= TOXIC_THRESHOLD).cast("int").alias("predicted"))


def unigram_token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words and unigram tokens of every document: doc_id, n_words, n_tokens."""
    return unigram.token_counts(read_table(spark, data_dir, "documents"), unigram.read_pieces())


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts, rule verdict and learned quality of every document."""
    documents = read_table(spark, data_dir, "documents")
    labelled = labelled_texts(documents, read_table(spark, data_dir, "labels"), "quality")
    model = quality.train(labelled, texts=documents.select(F.col("doc_id").alias("id"), "text"))
    return quality.assess(documents, model)


def bpe_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Token ids of every document and their decoding, as counts and SHA-256 digests."""
    return bpe.encode_documents(read_table(spark, data_dir, "documents"), bpe.read_vocabulary(), with_ids=False)


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Log probability of every document, learned from six folds out of seven.

    Columns: doc_id, held_out (not learned from), n_tokens, n_known,
    train_tokens, base_score (word frequencies alone) and score.
    """
    documents = read_table(spark, data_dir, "documents")
    model = language_model.train(documents.filter(fold("doc_id", 7) != 2))
    scored = language_model.score(documents, model)
    return scored.select("doc_id", (fold("doc_id", 7) == 2).alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")


def benchmark_overlaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document that holds a passage of a benchmark item, with the item and the place."""
    return decontaminate.find_overlaps(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"))


def secret_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Secrets in every document: counts by kind, a digest of the base kinds' spans, and all spans."""
    found = secret_scan.find_secrets(read_table(spark, data_dir, "documents").select("doc_id", "text"))
    base = [rule.kind for rule in secret_scan.BASE_RULES]

    def listed(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    def of_kinds(kinds: list[str]) -> Column:
        return F.filter("secrets", lambda s: s["kind"].isin(kinds))

    counts = [F.size(of_kinds([kind])).cast("bigint").alias(f"n_{kind}") for kind in base]
    return found.select("doc_id", *counts, F.sha2(listed(of_kinds(base)), 256).alias("base_sha256"), listed(F.col("secrets")).alias("spans"))


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near-duplicate group of every document: doc_id, n_shingles, component_id, kept."""
    return near_duplicates.near_duplicates(read_table(spark, data_dir, "documents"))


def recurring_line_removal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document without the lines that recur across documents."""
    return line_templates.drop_recurring_lines(read_table(spark, data_dir, "documents").select("doc_id", "text"))


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Passages of 50 words or more that documents share, each with the document that holds it first."""
    return passages.repeated_passages(read_table(spark, data_dir, "documents"))


def manifest_proofs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merkle manifest of the documents, grouped by language, with a trial of its proofs.

    Columns: doc_id, leaf, subroot, root, proof_sha256 (digest of the siblings
    on the path), folded_root and verified. For the trial one document in seven
    is folded with its ``n_chars`` changed by one, which its proof must reject.
    """
    documents = read_table(spark, data_dir, "documents")
    fields = [F.col(c) for c in ("doc_id", "source", "lang", "n_chars", "text")]
    more = (F.col("n_chars").cast("decimal(20,0)") + 1).alias("n_chars")
    altered = F.crc32(F.col("doc_id").cast("string")) % 7 == 0
    leaf = merkle.leaf_hash(fields)
    tried = F.when(altered, merkle.leaf_hash([*fields[:3], more, fields[4]])).otherwise(F.lit(None))
    found = merkle.manifest(documents, leaf, keep={"tried": tried})
    folded = merkle.fold_path(F.coalesce("tried", "leaf"), F.col("path"))
    out = found.select("doc_id", "leaf", "subroot", "root", merkle.path_digest(F.col("path")).alias("proof_sha256"), folded.alias("folded_root"))
    return out.withColumn("verified", F.col("folded_root") == F.col("root"))


def whitened_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every usable embedding along the leading components, scaled to unit variance.

    One row per vector and component: vec_id, component, n (vectors fitted),
    deviation (of the vector from the mean), whitened, explained (the
    component's share of the variance) and identity_error (of the whole result).
    """
    embeddings = read_table(spark, data_dir, "embeddings")
    model = whitening.fit(embeddings)
    whitened = whitening.whiten(embeddings, model)
    explained = F.array(*[F.lit(float(v / model.trace)) for v in model.values]).cast("array<double>")
    return whitened.select("vec_id", "deviation", F.posexplode("whitened").alias("place", "whitened")).select(
        "vec_id",
        (F.col("place") + 1).alias("component"),
        F.lit(model.n).cast("bigint").alias("n"),
        "deviation",
        "whitened",
        F.get(explained, F.col("place")).alias("explained"),
        F.lit(whitening.identity_error(whitened)).cast("double").alias("identity_error"),
    )


def network_quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality of every document, learned from the labelled documents of four folds out of five.

    Columns: doc_id, held_out (not learned from), score (0 to 1), predicted
    (1 from a score of 0.3 on).
    """
    documents = read_table(spark, data_dir, "documents")
    labels = read_table(spark, data_dir, "labels").filter((fold("doc_id", 5) != 0) & F.col("doc_id").isNotNull())
    network = quality_network.train(labels.groupBy(F.col("doc_id").alias("id")).agg(F.max("quality").alias("quality")), documents.select(F.col("doc_id").alias("id"), "text"))
    scored = quality_network.score(documents, network)
    return scored.select("doc_id", (fold("doc_id", 5) == 0).alias("held_out"), F.col("quality").alias("score"), (F.col("quality") >= GOOD_THRESHOLD).cast("int").alias("predicted"))
