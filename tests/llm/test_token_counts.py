"""Token counts against the libraries' own, on made-up texts."""

import os
import random

import numpy as np
import pytest

from climatlas.llm.token_counts import count_tokens, even_cuts, parts

SCHEMA = "doc_id long, text string, n_tokens string, id int"
FILES = ["piece_bpe_32k.model", "byte_bpe_50k.json", "word_bpe_49k.json"]


def texts():
    draw = random.Random(5)
    units = ["a", "word", " ", " ", " ", "  ", "\n", "\t ", "9", ".", "▁", "é", "é", "日本", "<s>", "<|endoftext|>", "'s", "😀", "Zoo", "\0"]
    made = ["", None, " ", "   ", "same text", "same text", "x" * 30_000, "no gap," * 900, "one two three " * 3000]
    return made + ["".join(draw.choices(units, k=draw.randint(1, 400))) for _ in range(300)]


def library(path):
    if path.endswith(".json"):
        from tokenizers import Tokenizer
        tokenizer = Tokenizer.from_file(path)
        return lambda text: len(tokenizer.encode(text, add_special_tokens=False).ids)
    import sentencepiece
    model = sentencepiece.SentencePieceProcessor(model_file=path)
    return lambda text: len(model.encode(text))


@pytest.mark.parametrize("file", FILES)
@pytest.mark.parametrize("limits", [{}, {"batch_bytes": 500, "part_chars": 20, "max_tokens": 50}])
def test_counts_equal_the_library(spark, file, limits):
    """Null, empty, long and repeated texts, a null and a repeated id, and columns with common names."""
    path = os.path.join(os.environ["TOKENIZER_DIR"], file)
    rows = [(None if i == 7 else max(i, 4), t, "x", 1) for i, t in enumerate(texts())]
    found = count_tokens(spark.createDataFrame(rows, SCHEMA).repartition(3), path, **limits).collect()
    count, most = library(path), limits.get("max_tokens", 4096)
    expected = [(i, len((t or "").encode()), count(t or ""), count(t or "") > most) for i, t, *_ in rows]
    assert sorted(map(tuple, found), key=str) == sorted(expected, key=str)


def test_no_rows(spark):
    path = os.path.join(os.environ["TOKENIZER_DIR"], FILES[0])
    assert count_tokens(spark.createDataFrame([], SCHEMA), path).collect() == []


def test_long_texts_are_cut_between_words():
    text = "alpha beta, gamma delta  epsilon zeta"
    assert list(parts(text, 0, 3)) == ["alpha", " beta, gamma", " delta  epsilon", " zeta"]
    assert " ".join(parts(text, 1, 3)) == text and list(parts("", 1, 3)) == [""]


def test_batches_hold_about_equal_bytes():
    sizes = np.array([5, 5, 5, 5, 100, 5, 5, 5, 5, 0])
    cuts = even_cuts(sizes, 40)
    assert cuts[0] == 0 and cuts[-1] == len(sizes) and cuts == sorted(set(cuts))
    assert even_cuts(np.full(1000, 10), 1000) == list(range(0, 1001, 100)) and even_cuts(np.zeros(3), 10) == [0, 3]
