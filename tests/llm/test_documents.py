"""Corpus operators on small made-up texts, against plain versions of the same results."""

import collections
import hashlib
import math
import os
import random
import re
import zlib

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from climatlas.llm.context_tree import score_texts
from climatlas.llm.fingerprints import fingerprint, fingerprint_documents, likeness
from climatlas.llm.key_filter import rows_with_keys
from climatlas.llm.near_dedup import _with_classes, near_duplicate_classes
from climatlas.llm.packing import default_tokenizer, pack_documents
from climatlas.llm.piece_encoding import CharacterMap, encode_documents
from climatlas.llm.quality_classifier import score_quality
from climatlas.llm.quality_rules import measure_quality
from climatlas.llm.sharding import shard_documents
from climatlas.llm.substring_dedup import remove_passages, repeated_passages
from tests.oracle import plan_text

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, id string, block int, size string"
WORD = re.compile(r"[^\x20\x09-\x0D]+")


def words(n, seed):
    draw = random.Random(seed)
    return ["".join(draw.choices("abdeghilmnorstu", k=draw.randint(2, 9))) for _ in range(n)]


def texts():
    base, passage = words(200, 1), " ".join(words(70, 2))
    near = base.copy()
    near[50] = "changed"
    made = [" ".join(base), " ".join(near), " ".join(base), "", None, "  \n\t ", "one", "Ünï ▁ 日本 <|x|>  two  spaces ",
            "the " * 60, "a line\na line\na line\n" * 5, " ".join(words(40, 3)) + " " + passage + " " + " ".join(words(50, 4)),
            " ".join(words(90, 5)) + " " + passage + " " + " ".join(words(20, 6)), " ".join(words(9000, 7)), "x" * 70_000]
    return made + [" ".join(words(60 + i, 10 + i)).capitalize() + "." for i in range(20)]


@pytest.fixture(scope="module")
def docs(spark):
    """Null, empty, long and repeated texts, null keys, and extra columns with common names."""
    rows = [(i, t, None if i % 5 == 0 else "en", "s" if i % 3 else None, 7, "x", 1, None) for i, t in enumerate(texts())]
    return spark.createDataFrame(rows, SCHEMA).repartition(3)


def by_id(df):
    rows = df.collect()
    assert len({r.doc_id for r in rows}) == len(rows)
    return {r.doc_id: r for r in rows}


def test_key_filter_keeps_every_key_and_few_others(spark):
    rows = spark.range(-5000, 20_000).selectExpr("nullif(id, 7) AS id", "id AS bucket", "'x' AS byte")
    kept = rows_with_keys(rows, spark.range(-5000, 20_000, 50).union(rows.where("id IS NULL").select("id")), "id")
    found = {r.id for r in kept.collect()}
    assert kept.columns == rows.columns and set(range(-5000, 20_000, 50)) <= found and len(found) < 510 and None not in found
    assert rows_with_keys(rows, rows.where("false"), "id").isEmpty()


def test_near_duplicates(docs):
    found = by_id(near_duplicate_classes(docs))
    assert len(found) == len(texts())
    assert {i for i, r in found.items() if r.class_id == 0} == {0, 1, 2}
    assert found[2].copy_of == 0 and found[4].class_id == 3 and found[5].class_id == 5


def test_near_duplicates_in_a_large_group_of_edited_copies(spark):
    """Most copies are too unlike each other; only those edited in about the same places are linked."""
    base, draw, rows = words(129, 31), random.Random(32), []
    for i in range(150):
        copy = base.copy()
        for at in draw.sample(range(5, 124), 2):
            copy[at] = f"edit{i}"
        rows.append((i, " ".join(copy)))
    sets = [{tuple(t.split()[k:k + 5]) for k in range(125)} for _, t in rows]
    label = list(range(len(rows)))
    for b in range(len(rows)):
        for a in range(b):
            if label[a] != label[b] and len(sets[a] & sets[b]) >= 0.8 * len(sets[a] | sets[b]):
                low, high = sorted((label[a], label[b]))
                label = [low if x == high else x for x in label]
    found = by_id(near_duplicate_classes(spark.createDataFrame(rows, "doc_id long, text string")))
    assert 20 < len(set(label)) < 140 and [found[i].class_id for i in range(len(rows))] == label


def test_repeated_passages(docs):
    rows = repeated_passages(docs.where("doc_id > 2")).collect()
    assert {(r.doc_id, *r.first_doc_ids) for r in rows} == {(11, 10)}
    left = by_id(remove_passages(docs.where("doc_id > 2"), repeated_passages(docs.where("doc_id > 2"))))
    assert left[10].text == texts()[10] and left[11].text == texts()[11][:rows[0].begin] + texts()[11][rows[0].begin + rows[0].length:]


def test_repeated_passages_with_an_edit(spark):
    """Sixty words copied into other surroundings with a word changed, left out or added."""
    rows, edits = [], (["changed"], [], ["one", "more"])
    for i in range(30):
        passage = words(60, 100 + i)
        copy = passage[:30] + edits[i % 3] + passage[31:]
        for k, own in enumerate((passage, copy)):
            rows.append((i + 100 * k, " ".join(words(80, 200 + i + 50 * k) + own + words(80, 300 + i + 50 * k))))
    found = by_id(repeated_passages(spark.createDataFrame(rows, "doc_id long, text string")))
    assert {i: r.first_doc_ids for i, r in found.items()} == {100 + i: [i] for i in range(30)}
    for i, text in rows[1::2]:
        passage = " ".join(text.split()[80:-80])
        assert text[found[i].begin:found[i].begin + found[i].length].strip() == passage


def test_quality_measures(docs):
    for i, r in by_id(measure_quality(docs)).items():
        text = texts()[i] or ""
        w = WORD.findall(text)
        runs = collections.Counter(tuple(w[k:k + 5]) for k in range(len(w) - 4))
        inside = {j for k in range(len(w) - 4) if runs[tuple(w[k:k + 5])] > 1 for j in range(k, k + 5)}
        lines = [x for x in text.split("\n") if WORD.search(x)]
        assert (r.n_words, r.word_chars, r.n_repeat_words, r.n_dup_lines) == (
            len(w), sum(map(len, w)), len(inside), len(lines) - len(set(lines)))
        assert r.n_symbols == len(re.findall(r"[#*$%&|<>]", text))
        assert r.base_failed == (len(w) < 10 or 100 * len(inside) > 20 * len(w)) and not (r.kept and r.base_failed)


def test_classifier_tells_held_out_texts_apart(spark):
    rows = [(i, " ".join(words(80, i)).capitalize() + "." if i % 2 else "!! ".join(words(80, i)).upper()) for i in range(120)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    labels = docs.selectExpr("doc_id", "CAST(doc_id % 2 AS INT) AS quality")
    found = by_id(score_quality(docs, labels))
    assert all(r.predicted == i % 2 and 0 <= r.score <= 1 for i, r in found.items() if r.held_out)
    assert {r.score for r in score_quality(docs, labels.where("false")).collect()} == {0.5}


@pytest.mark.parametrize("limits", [{}, {"sequence_tokens": 64, "max_segments": 4, "max_loss_tokens": 32}])
def test_packing(docs, limits):
    from tokenizers import Tokenizer
    tokenizer = Tokenizer.from_file(default_tokenizer())
    rows = pack_documents(docs, default_tokenizer(), **limits).collect()
    pieces, sequences = collections.defaultdict(list), collections.defaultdict(list)
    for r in rows:
        pieces[r.doc_id].append(r)
        sequences[r.sequence_id].append(r)
    for i, text in enumerate(texts()):
        ids, at = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 2], 0
        for r in sorted(pieces[i], key=lambda r: r.start):
            part = b"".join(x.to_bytes(4, "little") for x in ids[at:at + r.length])
            assert (r.start, r.ids_crc32, r.doc_tokens) == (at, zlib.crc32(part), len(ids))
            at += r.length
        assert at == len(ids)
    size = limits.get("sequence_tokens", 4096)
    for own in sequences.values():
        total = sum(r.length for r in own)
        assert total <= size and total & (total - 1) == 0 and len(own) <= limits.get("max_segments", 256)
        assert sum(r.loss_tokens for r in own) <= limits.get("max_loss_tokens", size)


def test_shards(docs):
    found = by_id(shard_documents(docs, shards=5))
    for i, r in found.items():
        data = (texts()[i] or "").encode()
        assert (r["size"], r.text_crc32) == (len(data) + 8, zlib.crc32(data))
    assert found[0].shard == found[2].shard and found[3].shard == found[4].shard
    for shard in range(5):
        slots = sorted(r.slot for r in found.values() if r.shard == shard)
        assert slots == list(range(len(slots)))


def test_fingerprints(docs):
    made = [t or "" for t in texts()]
    for i, r in by_id(fingerprint_documents(docs)).items():
        half = len(made[i]) // 2
        edited = made[i][:len(made[i]) - half] + made[i - 1][:half]
        assert (r.n_chars, r.edited_sha256) == (len(made[i]), hashlib.sha256(edited.encode()).hexdigest())
        assert r.fingerprint == fingerprint(made[i].encode()) and r.edited_fingerprint == fingerprint(edited.encode())
    assert likeness(fingerprint(made[0].encode()), fingerprint(made[1].encode())) > 0.9


def test_likelihoods(docs):
    small = bytes.maketrans(bytes(range(65, 91)), bytes(range(97, 123)))
    tokens = {i: [*(t or "").encode().translate(small).split(), 0] for i, t in enumerate(texts())}
    held = {i for i in tokens if zlib.crc32(str(i).encode()) % 7 == 2}
    count = collections.Counter(w for i in tokens if i not in held for w in tokens[i])
    total = count.total() + len(count) + 1
    for i, r in by_id(score_texts(docs)).items():
        assert (r.held_out, r.n_tokens, r.train_tokens) == (i in held, len(tokens[i]), count.total())
        assert r.n_known == sum(count[w] > 0 for w in tokens[i]) and r.score < 0
        assert r.base_score == pytest.approx(sum(math.log10((count[w] + 1) / total) for w in tokens[i]))


def test_pieces_match_the_library(docs):
    import sentencepiece
    path = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    library = sentencepiece.SentencePieceProcessor(model_file=path)
    for i, r in by_id(encode_documents(docs, path, with_pieces=True)).items():
        text = texts()[i] or ""
        assert r.ids == library.encode(text) and r.spanned_bytes == len(text.encode()) * bool(r.ids)
        assert r.decoded_sha256 == hashlib.sha256(library.decode(r.ids).encode()).hexdigest()


def test_compiled_character_map():
    import sentencepiece
    from sentencepiece import sentencepiece_model_pb2
    library = sentencepiece.SentencePieceNormalizer(rule_name="nfkc")
    rules = sentencepiece_model_pb2.NormalizerSpec()
    rules.ParseFromString(library.serialized_normalizer_spec())
    text = "ﬁne ①② ｶﾞ Ⅷ é plain"
    normal, sizes = CharacterMap(rules.precompiled_charsmap)(text)
    assert normal == library.normalize(text).replace("▁", " ").strip() and sum(sizes) == len(text.encode()) and len(sizes) == len(normal)


def test_empty_tables(docs):
    none = docs.where("false")
    labels = none.select("doc_id", F.lit(1).alias("quality"))
    for made in (near_duplicate_classes(none), repeated_passages(none), measure_quality(none), score_quality(none, labels),
                 pack_documents(none, default_tokenizer()), shard_documents(none), fingerprint_documents(none), score_texts(none)):
        assert made.count() == 0


def test_pipeline_stages(spark, data_root):
    data_dir = os.path.join(data_root, "odd")
    documents = spark.read.parquet(f"{data_dir}/documents.parquet")
    for name, stage in corpus_pipeline.STAGES[:-1]:
        kept = stage(spark, documents, data_dir)
        assert kept.columns == documents.columns and 0 < kept.count() <= documents.count()
    assert corpus_pipeline.run(spark, data_dir).count() > 0


def test_a_document_is_looked_up_once_for_all_its_groups(spark):
    members = spark.createDataFrame([(b, i) for i in (1, 2) for b in range(24)], "band long, id long")
    placed = _with_classes(members, spark.createDataFrame([(2, 0)], "node long, component long"))
    assert sorted(map(tuple, placed.collect())) == sorted((b, i, {1: 1, 2: 0}[i]) for i in (1, 2) for b in range(24))
    below = plan_text(placed, "simple").split("LeftOuter")[1]
    assert "collect_list" in below
