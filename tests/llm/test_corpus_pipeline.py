"""All stages over a small corpus made for the test."""

import os
import random
from pathlib import Path

import pytest


def _words(seed, n):
    rng = random.Random(seed)
    return " ".join("".join(rng.choice("abcdefgh") for _ in range(5)) for _ in range(n))


def test_every_stage_takes_effect(spark, tmp_path):
    if not Path(os.environ.get("TOKENIZER_DIR", ""), "piece_bpe_32k.model").is_file():
        pytest.skip("TOKENIZER_DIR has no model")
    import sentencepiece

    import corpus_pipeline

    passage, line = _words(900, 12), _words(901, 9)
    texts = {i: _words(i, 80) for i in range(40)} | {i: "buy!! " * 60 for i in range(100, 120)}
    texts[3] += "\n" + line
    texts[4] += "\n" + line
    texts[20] = texts[5].replace(texts[5].split()[40], "changed")
    texts[6] += " " + passage + " end"
    rows = [(i, t, "en", "web", len(t)) for i, t in texts.items()] + [(200, None, None, None, None), (201, "", "en", "web", 0)]
    tables = {"documents": spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long"),
              "labels": spark.createDataFrame([(i, int(i < 100), 0) for i in texts if i % 2 == 0], "doc_id long, quality int, toxic int"),
              "benchmark": spark.createDataFrame([("q", passage)], "item_id string, text string")}
    for name, table in tables.items():
        table.write.parquet(f"{tmp_path}/{name}.parquet")
    got = {r.doc_id: r for r in corpus_pipeline.run(spark, str(tmp_path)).collect()}
    assert not set(got) & {*range(100, 120), 20, 200, 201} and len(set(range(40)) - {20} - set(got)) <= 3
    own = sentencepiece.SentencePieceProcessor(model_file=str(Path(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")))
    back = {i: own.decode(r.ids) for i, r in got.items()}
    assert sum(line in t for t in back.values()) == 1 and not any(passage in t for t in back.values())
    assert back[7] == texts[7] and got[7].n_tokens == len(own.encode(texts[7]))
