"""Jobs that run the corpus operators on the tables in a data directory. Each job takes ``(spark, data_dir)``."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from buyodds.functions.literals import array_literal, double
from buyodds.llm import bpe, token_files, top_k, warc
from buyodds.llm.alignment import Aligner, with_link_support
from buyodds.llm.decontamination import Benchmark
from buyodds.llm.frames import read_corpus_table
from buyodds.llm.jaccard import JaccardJoin
from buyodds.llm.language import LanguageModel
from buyodds.llm.licences import scan_licences
from buyodds.llm.quality import MIN_QUALITY, QualityModel
from buyodds.llm.sharding import ShardTable
from buyodds.llm.tokenizer import tokenizer_path
from buyodds.llm.toxicity import DEFAULT_THRESHOLD, ToxicityModel
from buyodds.llm.whitening import Whitening, quantise_vectors
from buyodds.sources.outputs import OutputFolder

BYTE_LEVEL_TOKENIZER = "byte_bpe_50k.json"
WORD_LEVEL_TOKENIZER = "word_bpe_49k.json"
PIECE_TOKENIZER = "piece_bpe_32k.model"
# Predicates selecting each classifier's holdout set, which is excluded from training and used to measure accuracy.
_QUALITY_HELD_OUT = "crc32(string(doc_id)) % 5 <=> 0"
_TOXICITY_HELD_OUT = "crc32(string(doc_id)) % 3 <=> 1"
_LANGUAGE_HELD_OUT = "crc32(string(doc_id)) % 4 <=> 2"


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the benchmark items in each document and their spans, allowing edits to up to 20% of an item's words."""
    benchmark = Benchmark(read_corpus_table(spark, data_dir, "benchmark"))
    return benchmark.find_leaks(read_corpus_table(spark, data_dir, "documents"))


def packed_token_files(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    tokenizer_dir: str | None = None,
) -> DataFrame:
    """Write bit-packed ``tokens``, ending each document with id 1, and return its stored offset, count and checksum."""
    docs = read_corpus_table(spark, data_dir, "documents")
    tokenizer_file = tokenizer_path(WORD_LEVEL_TOKENIZER, tokenizer_dir)
    with OutputFolder(spark, output_dir).new_bundle("tokens") as bundle:
        token_files.write_token_files(docs, bundle.root, tokenizer_file, end_id=1)
    tokens_df = token_files.read_token_files(spark, bundle.root, as_bytes=True)
    return tokens_df.selectExpr(
        "doc_id",
        "start",
        "length(token_ids) DIV 4 AS n_tokens",
        "crc32(token_ids) AS ids_crc32",
    )


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the top 20 neighbours by inner product for every 20th ``vec_id``, with embeddings quantised to 1/64."""
    vectors_df = top_k.quantise(
        read_corpus_table(spark, data_dir, "embeddings"), scale=64
    )
    return top_k.top_k_search(
        vectors_df.filter("id % 20 = 0"), vectors_df, k=20
    ).withColumnRenamed("id", "vec_id")


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document to a near-duplicate cluster, using a Jaccard threshold of 0.75 on five-word shingles."""
    return (
        JaccardJoin()
        .components(read_corpus_table(spark, data_dir, "documents"))
        .drop("n_rows")
    )


def archived_pages(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write all pages to ``archives`` as WARC streams, make them seekable, and summarise the indexed records.

    If any record is lost, the job fails and the previously published archives remain current.
    """
    records_df = warc.build_warc_records(read_corpus_table(spark, data_dir, "pages"))
    with OutputFolder(spark, output_dir).new_bundle("archives") as bundle:
        streams = warc.write_archives(records_df, bundle.subfolder("streams"))
        warc.validate_archive_report(
            streams, warc.normalise_archives(streams, bundle.subfolder("seekable"))
        )
    is_revisit = "fields['warc-type'] = 'revisit'"
    return warc.read_records(
        warc.read_index(spark, bundle.subfolder("seekable"))
    ).selectExpr(
        "bigint(fields['warc-page-id']) AS page_id",
        f"if({is_revisit}, bigint(http_fields['content-length']), length(payload)) AS payload_bytes",
        f"if({is_revisit}, substring_index(fields['warc-payload-digest'], ':', -1), sha1(payload)) AS payload_digest",
        "fields['warc-type'] AS record_type",
        "bigint(fields['warc-refers-to-page-id']) AS refers_to",
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score document toxicity. ``predicted`` uses the default threshold and ``rejected`` the per-language one."""
    return (
        train_toxicity_model(spark, data_dir)
        .score(read_corpus_table(spark, data_dir, "documents"))
        .select(
            *_prediction_columns(_TOXICITY_HELD_OUT, DEFAULT_THRESHOLD),
            "threshold",
            "rejected",
        )
    )


def document_licences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the licences detected in each document, along with the best match."""
    return scan_licences(read_corpus_table(spark, data_dir, "documents"))


def sharded_documents(
    spark: SparkSession, data_dir: str, output_dir: str | None = None, shards: int = 64
) -> DataFrame:
    """Write the documents to balanced ``shards`` and return each document's shard and slot."""
    shard_table = ShardTable.fill(
        f"shard-{shard_idx:05d}" for shard_idx in range(shards)
    )
    with OutputFolder(spark, output_dir).new_bundle("shards") as bundle:
        sharded_df = shard_table.write(
            read_corpus_table(spark, data_dir, "documents"),
            bundle.subfolder("documents"),
        )
    return sharded_df.select(
        "doc_id",
        "shard",
        "slot",
        F.octet_length("text").cast("long").alias("text_bytes"),
    )


def bpe_round_trip(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Encode and decode each document, returning its token count and digests of the token ids and decoded text."""
    return encode_documents(
        read_corpus_table(spark, data_dir, "documents"), tokenizer_dir
    ).drop("token_ids")


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score document quality. ``predicted`` indicates whether the score meets the minimum quality threshold."""
    scored_df = train_quality_model(spark, data_dir).score(
        read_corpus_table(spark, data_dir, "documents")
    )
    return scored_df.select(*_prediction_columns(_QUALITY_HELD_OUT, MIN_QUALITY))


def document_languages(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Predict each document's language from its text, training on the language labels of 75% of the documents.

    If ``output_dir`` is set, the ``language_model`` is saved there for use on corpora without language labels.
    """
    docs = read_corpus_table(spark, data_dir, "documents")
    model = LanguageModel.fit(docs.filter(f"NOT ({_LANGUAGE_HELD_OUT})"))
    if output_dir:
        model.save(OutputFolder(spark, output_dir))
    return model.identify(docs).selectExpr(
        "doc_id",
        f"{_LANGUAGE_HELD_OUT} AS held_out",
        "lang_pred",
        "score",
        "runner_up",
        "ambiguous",
    )


def tokenizer_alignment(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Align each document's byte-level and SentencePiece tokens, and report the corpus frequency of its links."""
    aligner = Aligner.read(
        *(
            tokenizer_path(name, tokenizer_dir)
            for name in (BYTE_LEVEL_TOKENIZER, PIECE_TOKENIZER)
        )
    )
    docs = read_corpus_table(spark, data_dir, "documents")
    count_cols = ["n_a", "n_b", "n_groups", "n_links"]
    aligned_df = aligner.align(
        docs, [*count_cols, "pairs", "pair_links", "group_text"]
    ).selectExpr(
        "* EXCEPT (group_text)",
        "if(n_groups = 0, '', sha2(group_text, 256)) AS groups_sha256",
    )
    return with_link_support(aligned_df).select(
        "doc_id", *count_cols, "n_best", "count_sum", "groups_sha256"
    )


def whitened_embeddings(
    spark: SparkSession,
    data_dir: str,
    components: int = 4,
    output_dir: str | None = None,
) -> DataFrame:
    """Quantise embeddings to 1/256 and project them onto the top principal components, scaled to unit variance.

    The components are fitted on the deduplicated embeddings. If ``output_dir`` is set, the ``whitening`` model is
    saved there so that new embeddings can be projected into the same space.
    """
    vectors_df = quantise_vectors(
        read_corpus_table(spark, data_dir, "embeddings"), scale=256
    )
    model = Whitening.fit(vectors_df, components)
    if output_dir:
        model.save(OutputFolder(spark, output_dir))
    whitened_df = model.transform(
        vectors_df.withColumn("deviation", model.centre.deviation())
    )
    # Explode literal indices so Spark does not evaluate the whitening a second time just to check for an empty array.
    component_indices = array_literal(
        list(range(1, len(model.variances) + 1)), "array<int>"
    )
    return whitened_df.selectExpr(
        "*", f"explode({component_indices}) AS component"
    ).selectExpr(
        "id AS vec_id",
        "component",
        f"{model.centre.n}L AS n",
        "deviation",
        "whitened[component - 1] AS whitened",
        f"{array_literal(model.explained.tolist(), 'array<double>')}[component - 1] AS explained",
        f"{double(model.identity_error)} AS identity_error",
    )


def train_quality_model(spark: SparkSession, data_dir: str) -> QualityModel:
    """Train the quality classifier on the labels in ``data_dir``, holding out one fifth."""
    labels = read_corpus_table(spark, data_dir, "labels").filter(
        f"NOT ({_QUALITY_HELD_OUT})"
    )
    return QualityModel.fit(read_corpus_table(spark, data_dir, "documents"), labels)


def train_toxicity_model(spark: SparkSession, data_dir: str) -> ToxicityModel:
    """Train and calibrate the toxicity classifier on the labels in ``data_dir``, holding out one third."""
    labels = read_corpus_table(spark, data_dir, "labels").filter(
        f"NOT ({_TOXICITY_HELD_OUT})"
    )
    return ToxicityModel.fit(read_corpus_table(spark, data_dir, "documents"), labels)


def encode_documents(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Tokenize each document, returning the ``bpe_round_trip`` columns followed by ``token_ids``."""
    tokenizer_file = tokenizer_path(BYTE_LEVEL_TOKENIZER, tokenizer_dir)
    return bpe.encode(
        docs, tokenizer_file, ["token_ids", "id_bytes", "decoded"]
    ).selectExpr(
        "doc_id",
        "bigint(size(token_ids)) AS n_tokens",
        "sha2(id_bytes, 256) AS ids_sha256",
        "sha2(decoded, 256) AS decoded_sha256",
        "token_ids",
    )


def _prediction_columns(held_out: str, threshold: float) -> list[Column | str]:
    predicted = (F.col("score") >= threshold).cast("int")
    return [
        "doc_id",
        F.expr(held_out).alias("held_out"),
        "score",
        predicted.alias("predicted"),
    ]
