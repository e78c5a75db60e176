"""Jobs that run each corpus operator on a full table and return one row per document or page."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallywatch.llm import sentence_pieces, warc
from tallywatch.llm.columns import in_fold, null_to_empty
from tallywatch.llm.decontamination import MatchParams, mark_contamination
from tallywatch.llm.exact_dedup import report_exact_duplicates
from tallywatch.llm.html_extraction import extract_main_text
from tallywatch.llm.jaccard_join import JoinParams, near_duplicate_components
from tallywatch.llm.language_id import fit_language_model, identify_languages
from tallywatch.llm.stages import MIN_QUALITY, quality_score, read_corpus_table
from tallywatch.llm.substring_dedup import remove_repeated_windows
from tallywatch.llm.suffix_dedup import remove_repeated_bytes
from tallywatch.sources.scratch import new_scratch_path


def sentencepiece_tokens(
    spark: SparkSession, data_dir: str, model_path: str | None = None
) -> DataFrame:
    """Encode each document as SentencePiece ids and check that they decode to the original text."""
    round_trip = sentence_pieces.round_trip(
        "text", sentence_pieces.read_model(model_path)
    )
    encoded = _read_texts(spark, data_dir).withColumn("trip", round_trip)
    return encoded.select(
        "doc_id",
        F.col("trip.ids").alias("token_ids"),
        F.coalesce(F.array_size("trip.ids"), F.lit(0)).cast("long").alias("n_tokens"),
        F.sha2("trip.decoded", 256).alias("decoded_sha256"),
        F.col("trip.decoded").eqNullSafe(F.col("text")).alias("round_trip"),
    )


def exact_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group exact duplicates, ignoring ASCII case, and report which document to keep."""
    return report_exact_duplicates(_read_texts(spark, data_dir))


def suffix_array_dedup(
    spark: SparkSession, data_dir: str, min_bytes: int = 400
) -> DataFrame:
    """Remove long repeated byte sequences and report removal statistics per document."""
    deduplicated = remove_repeated_bytes(
        _read_texts(spark, data_dir), min_bytes=min_bytes
    )
    n_bytes = F.octet_length(null_to_empty("text")).cast("long")
    return deduplicated.select(
        "doc_id",
        n_bytes.alias("n_bytes"),
        (n_bytes - F.octet_length("kept_bytes")).alias("n_removed"),
        F.size("removed_spans").cast("long").alias("n_spans"),
        F.sha2("kept_bytes", 256).alias("kept_sha256"),
    )


def substring_dedup(
    spark: SparkSession, data_dir: str, window_words: int = 35
) -> DataFrame:
    """Remove long repeated word sequences and report removal statistics per document."""
    deduplicated = remove_repeated_windows(
        _read_texts(spark, data_dir), window_words=window_words
    )
    normalized_text = F.trim(
        F.regexp_replace(null_to_empty("text"), r"[\x09-\x0D ]{2,}|[\x09-\x0D]", " ")
    )
    return deduplicated.select(
        "doc_id",
        "n_words",
        "n_removed",
        F.sha2(normalized_text, 256).alias("kept_sha256"),
    )


def jaccard_components(
    spark: SparkSession, data_dir: str, shingle_words: int = 5, percent: int = 75
) -> DataFrame:
    """Cluster near-duplicate documents by the Jaccard similarity of their word shingles."""
    params = JoinParams(shingle_words, percent)
    return near_duplicate_components(_read_texts(spark, data_dir), params=params).drop(
        "text"
    )


def warc_round_trip(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    min_revisit_bytes: int = 0,
) -> DataFrame:
    """Write the pages to WARC files, read them back and return the record metadata."""
    warc_dir = output_dir or new_scratch_path(spark, "warc")
    pages = read_corpus_table(spark, data_dir, "pages")
    warc.write_warc(pages, warc_dir, warc.ArchiveParams(min_revisit_bytes))
    return warc.read_warc(spark, warc_dir, with_payloads=False).select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to", "url"
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the quality of each document, holding out a fifth of the labels for evaluation."""
    docs = _read_texts(spark, data_dir)
    held_out = in_fold("doc_id", folds=5, fold=0)
    score = quality_score(
        docs, read_corpus_table(spark, data_dir, "labels").filter(~held_out)
    )
    scored = docs.select("doc_id", held_out.alias("held_out"), score.alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= MIN_QUALITY).cast("int"))


def main_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main article text from each page."""
    extracted = extract_main_text(read_corpus_table(spark, data_dir, "pages"))
    n_chars = F.length("text").cast("long")
    return extracted.select("page_id", "url", "text", n_chars.alias("n_chars"))


def benchmark_contamination(
    spark: SparkSession, data_dir: str, window_words: int = 10, percent: int = 100
) -> DataFrame:
    """Count the contaminated words and the matched benchmark items for each document."""
    marked = mark_contamination(
        _read_texts(spark, data_dir),
        read_corpus_table(spark, data_dir, "benchmark"),
        params=MatchParams(
            window_words, min(window_words, MatchParams.shingle_words), percent
        ),
    )
    sorted_item_ids = F.sort_array(F.col("item_ids").cast("array<string>"))
    return marked.select(
        "doc_id",
        "n_words",
        F.size("hit_words").cast("long").alias("n_hit"),
        F.size("item_ids").cast("long").alias("n_items"),
        F.sha2(F.array_join(sorted_item_ids, ","), 256).alias("items_sha256"),
        (F.size("hit_words") > 0).alias("contaminated"),
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the language of each document, holding out a quarter of them for evaluation."""
    docs = read_corpus_table(spark, data_dir, "documents")
    held_out = in_fold("doc_id", folds=4, fold=2)
    predictions = identify_languages(docs, fit_language_model(docs.filter(~held_out)))
    return predictions.select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score", "ambiguous"
    )


def _read_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_corpus_table(spark, data_dir, "documents").select("doc_id", "text")
