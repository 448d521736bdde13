"""Jobs over a folder of text tables; each applies one operator to its whole table."""

from __future__ import annotations

import os
import secrets
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlens.llm import archives, chat, collocations, contamination, lines, near_dedup, pieces, pivots, quality, surrogates, token_blocks, toxicity, whitening
from marketlens.session import materialize

#: The id that ends each document in token files.
END_ID = 2
#: Environment variable with the secret key of surrogates; without it, a new key is drawn for each run.
KEY_VARIABLE = "SURROGATE_KEY"


def _table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def _tokenizer(name: str, folder: str | None) -> Path:
    return Path(folder or os.environ["TOKENIZER_DIR"], name)


def document_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near-duplicate groups of all documents, on shingles of four words."""
    return near_dedup.near_duplicates(_table(spark, data_dir, "documents"), words=4)


def token_files(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Write the token ids of all documents, read them back and give place, number and checksum of each."""
    tokenizer = _tokenizer("word_bpe_49k.json", tokenizer_dir).read_text(encoding="utf-8")
    files = token_blocks.write_token_files(_table(spark, data_dir, "documents"), tokenizer, END_ID)
    return token_blocks.read_token_files(files).select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))


def page_archives(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive all pages, read the archives back and give each record's kind and payload digest."""
    files = archives.write_archives(_table(spark, data_dir, "pages"))
    return archives.read_archives(files).select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")


def piece_round_trip(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Encode and decode all documents; gives the number of ids and digests of the ids and of the decoded text."""
    model = _tokenizer("piece_bpe_32k.model", tokenizer_dir).read_bytes()
    coded = pieces.encode_pieces(_table(spark, data_dir, "documents").select("doc_id", "text"), model).drop("text")
    out = pieces.decode_pieces(coded, model)
    return out.select("doc_id", F.size("ids").cast("long").alias("n_tokens"), F.sha2(F.array_join(F.col("ids").cast("array<string>"), ","), 256).alias("ids_sha256"),
                      F.sha2(F.col("decoded").cast("binary"), 256).alias("decoded_sha256"))


def vector_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near-duplicate groups of all embedding vectors."""
    return pivots.near_duplicate_vectors(_table(spark, data_dir, "embeddings"))


def quality_selection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weight of all documents against good text, and which are kept."""
    return quality.resample(_table(spark, data_dir, "documents"), _table(spark, data_dir, "labels"))


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words of all documents inside benchmark windows, and the items they come from."""
    docs = _table(spark, data_dir, "documents").select("doc_id", "text")
    found = contamination.find_contamination(docs, _table(spark, data_dir, "benchmark"))
    hit = F.aggregate("spans", F.lit(0).cast("long"), lambda n, s: n + s["last"] - s["first"])
    return found.select("doc_id", "n_words", hit.alias("n_hit"), F.size("items").cast("long").alias("n_items"),
                        F.sha2(F.array_join(F.array_sort("items"), ","), 256).alias("items_sha256"), (hit > 0).alias("contaminated"))


def line_removal(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents without the lines that repeat elsewhere."""
    return lines.remove_repeated_lines(_table(spark, data_dir, "documents"))


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity of all documents; a fifth of the ids, by checksum, is never learnt from."""
    docs = _table(spark, data_dir, "documents").select("doc_id", "text")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0, F.lit(False))
    field = toxicity.train(docs, _table(spark, data_dir, "labels").where(~held_out))
    return toxicity.score_toxicity(docs.withColumn("held_out", held_out), field) \
        .select("doc_id", "held_out", "score", (F.col("score") >= 0.5).cast("int").alias("predicted"), "offending")


def private_data_removal(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents with surrogates for personal data; without a key in the environment, no later run can give the same ones."""
    key = os.environ.get(KEY_VARIABLE)
    return surrogates.replace_entities(_table(spark, data_dir, "documents"), key.encode() if key else secrets.token_bytes(32))


#: Components and phrases that the reports of whole tables list.
COMPONENTS, PHRASES = 32, 2000


def whitened_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """All usable embeddings along their main components, in fixed-point form, with how well the components hold.

    Entries become whole numbers (64ths, moved by a million), so that each vector's squared ``deviation`` from
    the mean, times the squared number of rows, is exact. It fails rather than overflow, from some ten million rows on.
    """
    vectors = whitening.usable(_table(spark, data_dir, "embeddings"), "embedding")
    fixed = F.transform("embedding", lambda c: F.floor(64 * c.cast("double")) + 1_000_000)
    whole = materialize(vectors.select("vec_id", fixed.alias("embedding")), "whole-vectors")
    fitted = whitening.fit_whitening(whole)
    schema = "vec_id long, component int, n long, deviation long, whitened double, explained double, identity_error double"
    if fitted is None or not len(fitted.variances):
        return spark.createDataFrame([], schema)
    out = materialize(whitening.whiten(whole, fitted, COMPONENTS), "whitened")
    error = whitening.identity_error(out)
    n, sums = F.lit(fitted.n).cast("long"), F.array(*[F.lit(s).cast("long") for s in fitted.sums])
    apart = F.zip_with("embedding", sums, lambda x, s: (n * x - s) * (n * x - s))
    deviation = F.aggregate(apart, F.lit(0).cast("long"), lambda total, x: total + x)
    share = F.array(*[F.lit(float(v / fitted.total)) for v in fitted.variances[:COMPONENTS]])
    rows = out.select("vec_id", deviation.alias("deviation"), F.posexplode("whitened").alias("at", "whitened"))
    return rows.select("vec_id", (F.col("at") + 1).alias("component"), n.alias("n"), "deviation", "whitened", share[F.col("at")].alias("explained"), F.lit(error).alias("identity_error"))


def conversation_texts(turns: DataFrame) -> DataFrame:
    """Format conversations, and digest what the formatted text gives back: all turns, and the texts that a model learns."""
    back = chat.read_conversations(materialize(chat.format_conversations(turns), "conversations"))
    every = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    learnt = F.array_join("learnt", "")
    return back.select("conv_id", F.size("turns").cast("long").alias("n_turns"), F.sha2(every.cast("binary"), 256).alias("turns_sha256"), F.length(learnt).cast("long").alias("loss_chars"),
                       F.sha2(learnt.cast("binary"), 256).alias("loss_sha256"), F.length("formatted").cast("long").alias("formatted_chars"))


def phrases(spark: SparkSession, data_dir: str) -> DataFrame:
    """The phrases of each language whose words belong together most."""
    return collocations.collocations(_table(spark, data_dir, "documents"), PHRASES)
