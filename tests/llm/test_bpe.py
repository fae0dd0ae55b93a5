import os

import numpy as np
import pytest
from tokenizers import Tokenizer

from tillpoint.llm import bpe
from tillpoint.llm.lexicon import Lexicon, compile_lexicon
from tillpoint.llm.queries import vocabulary

FILE = "word_bpe_49k.json"


@pytest.fixture(scope="module")
def spec():
    return vocabulary(FILE)


@pytest.fixture(scope="module")
def library():
    return Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], FILE))


# Made-up texts with control strings, rare scripts, combining marks and long runs.
ODD = [
    None, "", "   \n\t ", "Hello, World's  best test 1234", "<|endoftext|> hi<|startoftext|>x <|ENDOFTEXT|>",
    "İstanbul ŒUVRE ΑΣ ΟΔΥΣΣΕΥΣ. ß éä", "日本語 テスト 👍🏽", "a" * 3000 + "!" * 999, "don't we'll\x00x\x1cy\x85z 　 w",
    "Hello, World's  best test 1234",
]


def test_ids_and_text_equal_the_library(spark, spec, library, data_dir):
    real = [r[0] for r in spark.read.parquet(f"{data_dir}/sf0.001/documents.parquet").select("text").collect()]
    texts = ODD + real
    rows = spark.createDataFrame([(i % 7 or None, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, token_ids string")
    got = bpe.decode(bpe.encode(rows, spec, limit=500), spec).collect()
    assert len(got) == len(texts)
    by_text = {r["text"]: r for r in got}
    for text in texts:
        want = library.encode(text or "", add_special_tokens=False).ids
        row = by_text[text]
        assert np.frombuffer(row["token_ids"], "<u4").tolist() == want
        assert row["n_tokens"] == len(want)
        assert row["decoded"] == library.decode(want, skip_special_tokens=False)


def test_empty_table(spark, spec):
    rows = spark.createDataFrame([], "doc_id long, text string")
    assert bpe.decode(bpe.encode(rows, spec), spec).collect() == []


def test_lexicon_finds_its_words_only_and_shares_endings():
    words = [b"", b"a", b"nation", b"nations", b"station", b"stations", "é".encode(), b"zebra"]
    lexicon = Lexicon(compile_lexicon([(w, [i, i + 1][: 1 + i % 2]) for i, w in enumerate(words)] + [(b"a", [99])]))
    asked = words + [b"nat", b"nationsx", b"b", b"\xff"]
    want = [np.array([i, i + 1][: 1 + i % 2], "<u4").tobytes() for i in range(len(words))] + [None] * 4
    assert lexicon.find(asked) == want
    assert len(lexicon._keys) < sum(map(len, words)) - 8
    assert Lexicon(compile_lexicon([])).find([b"a"]) == [None]
