"""Queries that run each operator with its production settings.

Inputs are read from a directory containing the `documents`, `pages` and `embeddings` tables. The SQL constants
are brute-force DuckDB reference queries that produce the same results.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickspark.llm.documents import DocumentFields
from clickspark.llm.exact_dedup import find_exact_duplicates
from clickspark.llm.language import (
    TrigramModel,
    extract_declared_language,
    identify_languages,
    extract_visible_text,
)
from clickspark.llm.line_dedup import dedupe_lines
from clickspark.llm.packing import pack_documents
from clickspark.llm.piece_codec import encode_texts
from clickspark.llm.pivot_search import PivotIndex
from clickspark.llm.pseudonyms import pseudonymize
from clickspark.llm.simhash import near_duplicate_groups
from clickspark.llm.substring_dedup import dedupe_substrings
from clickspark.llm.token_counts import count_tokens
from clickspark.session import configure

# Vocabulary files in $TOKENIZER_DIR.
PIECE_MODEL = "piece_bpe_32k.model"
COUNTING_TOKENIZER = "byte_bpe_50k.json"
PACKING_TOKENIZER = "word_bpe_49k.json"

TOKEN_LIMIT = 1024
SEQUENCE_TOKENS = 2048
END_OF_DOCUMENT_ID = 1

PSEUDONYM_KEY_SETTING = "spark.clickspark.pseudonyms.secret"
# Public placeholder key: pseudonyms generated with it provide no protection.
DEMONSTRATION_KEY = "demonstration key"


def read_corpus_table(
    spark: SparkSession, data_dir: str, name: str = "documents"
) -> DataFrame:
    return configure(spark).read.parquet(f"{data_dir}/{name}.parquet")


def get_pseudonym_key(spark: SparkSession) -> str:
    """Return the pseudonymization key from the session config, falling back to the demo key."""
    return spark.conf.get(PSEUDONYM_KEY_SETTING, DEMONSTRATION_KEY)


def line_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove lines whose word set has a Jaccard similarity of at least 0.8 with an earlier line in the corpus."""
    deduped = dedupe_lines(read_corpus_table(spark, data_dir))
    return deduped.select("doc_id", "n_lines", "n_removed_lines", "text")


LINE_DEDUP_SQL = r"""
WITH lines AS (
    SELECT doc_id, line, row_number() OVER (ORDER BY doc_id, line_no) AS place,
           list_distinct(regexp_extract_all(line, '[^\x20\x09-\x0D]+')) AS words
    FROM (SELECT doc_id, unnest(parts) AS line, generate_subscripts(parts, 1) AS line_no
          FROM (SELECT doc_id, string_split(coalesce(text, ''), chr(10)) AS parts FROM documents))),
tokens AS (SELECT place, len(words) AS size, unnest(words) AS word FROM lines),
removed AS (
    SELECT DISTINCT a.place FROM tokens a JOIN tokens b
      ON a.word = b.word AND b.place < a.place AND 5 * least(a.size, b.size) >= 4 * greatest(a.size, b.size)
    GROUP BY a.place, a.size, b.place, b.size HAVING 5 * count(*) >= 4 * (a.size + b.size - count(*))),
cleaned AS (
    SELECT doc_id, count(*) FILTER (len(words) > 0) AS n_lines, count(removed.place) AS n_removed_lines,
           coalesce(string_agg(line, chr(10) ORDER BY lines.place) FILTER (removed.place IS NULL), '') AS kept
    FROM lines LEFT JOIN removed ON lines.place = removed.place GROUP BY doc_id)
SELECT doc_id, n_lines, n_removed_lines, CASE WHEN text IS NOT NULL THEN kept END AS text
FROM cleaned JOIN documents USING (doc_id)
"""


def substring_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove previously seen 20-word spans and return per-document word counts and a hash of the remaining text."""
    deduped = dedupe_substrings(read_corpus_table(spark, data_dir), window=20)
    return deduped.select(
        "doc_id", "n_words", "n_removed", F.sha2("kept_text", 256).alias("kept_sha256")
    )


SUBSTRING_DEDUP_SQL = r"""
WITH split AS (SELECT doc_id, regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+') AS parts FROM documents),
words AS (SELECT doc_id, unnest(parts) AS word, generate_subscripts(parts, 1) AS place FROM split),
windows AS (
    SELECT *, string_agg(word, ' ') OVER ahead AS phrase, count(*) OVER ahead AS size FROM words
    WINDOW ahead AS (PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 19 FOLLOWING)),
judged AS (
    SELECT *, size = 20 AND row_number() OVER (PARTITION BY phrase ORDER BY doc_id, place) > 1 AS repeated
    FROM windows),
covered AS (SELECT *, bool_or(repeated) OVER (PARTITION BY doc_id ORDER BY place ROWS 19 PRECEDING) AS gone FROM judged)
SELECT doc_id, count(word) AS n_words, count(word) FILTER (gone) AS n_removed,
       sha256(coalesce(string_agg(word, ' ' ORDER BY place) FILTER (NOT gone), '')) AS kept_sha256
FROM documents LEFT JOIN covered USING (doc_id) GROUP BY doc_id
"""


def exact_top_k(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every 50th vector, find the top five other vectors by inner product, quantizing components to 1/256."""
    embeddings = read_corpus_table(spark, data_dir, "embeddings")
    # `floor` would convert NaN and infinity to finite numbers. Use null instead to exclude the vector from the search.
    quantized = F.transform(
        "embedding",
        lambda x: F.when(F.abs(x) < float("inf"), F.floor(256 * x.cast("double"))),
    )
    vectors = embeddings.select("vec_id", quantized.alias("embedding"))
    neighbors = PivotIndex.build(vectors).search(
        vectors.filter(F.col("vec_id") % 50 == 0), k=5
    )
    return neighbors.withColumn("score", F.col("score").try_cast("long"))


EXACT_TOP_K_SQL = """
WITH vectors AS (
    SELECT vec_id, [floor(256 * x::DOUBLE) FOR x IN embedding] AS steps FROM embeddings
    WHERE len([x FOR x IN embedding IF isfinite(x)]) = len(embedding)),
scored AS (
    SELECT q.vec_id AS query_id, v.vec_id, list_inner_product(q.steps, v.steps)::BIGINT AS score
    FROM vectors q JOIN vectors v ON q.vec_id <> v.vec_id WHERE q.vec_id % 50 = 0)
SELECT query_id, (row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id))::INT AS rank, vec_id, score
FROM scored QUALIFY rank <= 5
"""


def sentencepiece_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SentencePiece token count, with hashes of the token ids and the decoded text."""
    return encode_texts(
        read_corpus_table(spark, data_dir), PIECE_MODEL, decode=True
    ).select(
        "doc_id",
        F.size("token_ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("token_ids").cast("array<string>"), ","), 256).alias(
            "ids_sha256"
        ),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def simhash_near_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's hex SimHash and the minimum id in its connected component (Hamming distance <= 4)."""
    groups = near_duplicate_groups(read_corpus_table(spark, data_dir))
    return groups.withColumn(
        "fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    )


def token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count bytes and tokens per document, and flag documents that exceed a 1,024-token context window."""
    counts = count_tokens(read_corpus_table(spark, data_dir), COUNTING_TOKENIZER)
    return counts.select(
        "doc_id",
        "n_bytes",
        "n_tokens",
        (F.col("n_tokens") > TOKEN_LIMIT).alias("over_limit"),
    )


def language_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Identify the language of each web page and document using a trigram model fitted on the document labels.

    Pages are keyed by `page_id` and use their markup and URL as additional signals. Documents are keyed by
    `doc_id` and use their source in place of the host; a document's own label is not used as a signal.
    """
    documents = read_corpus_table(spark, data_dir)
    pages = read_corpus_table(spark, data_dir, "pages")
    model = TrigramModel.fit(documents)
    pages_with_text = pages.withColumn("text", extract_visible_text(F.col("html")))
    declared_language = extract_declared_language(F.col("html"))
    page_predictions = identify_languages(
        pages_with_text,
        model,
        F.col("url"),
        declared_language,
        fields=DocumentFields("page_id"),
    )
    predictions = identify_languages(documents, model, F.col("source")).unionByName(
        page_predictions, allowMissingColumns=True
    )
    confidence = F.round("confidence", 6).alias("confidence")
    return predictions.select(
        "doc_id",
        "page_id",
        "language",
        confidence,
        "text_language",
        F.col("accepted").alias("kept"),
    )


def pii_pseudonyms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pseudonymize the PII in each document and report the number and kinds of values replaced."""
    return pseudonymize(
        read_corpus_table(spark, data_dir), get_pseudonym_key(spark)
    ).select(
        "doc_id",
        "text",
        F.size("pii_kinds").cast("long").alias("n_replaced"),
        F.array_join(F.array_sort(F.array_distinct("pii_kinds")), ",").alias("kinds"),
    )


def sequence_packing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack documents into 2,048-token sequences and return each chunk's position and token id checksum."""
    chunks = pack_documents(
        read_corpus_table(spark, data_dir),
        PACKING_TOKENIZER,
        END_OF_DOCUMENT_ID,
        SEQUENCE_TOKENS,
    )
    checksum = F.crc32("tokens").alias("ids_crc32")
    return chunks.select(
        "doc_id", "start", "length", checksum, "doc_tokens", "sequence_id", "offset"
    )


def exact_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each document to the highest `doc_id` with identical text, ignoring ASCII case."""
    groups = find_exact_duplicates(read_corpus_table(spark, data_dir))
    return groups.select(
        "doc_id",
        "keep_id",
        "group_size",
        "kept",
        F.lower(F.hex("digest")).alias("text_sha256"),
    )


EXACT_DEDUP_SQL = """
SELECT doc_id, max(doc_id) OVER same AS keep_id, count(*) OVER same AS group_size,
       doc_id = max(doc_id) OVER same AS kept, sha256(content) AS text_sha256
FROM (SELECT doc_id,
             translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS content
      FROM documents)
WINDOW same AS (PARTITION BY content)
"""
