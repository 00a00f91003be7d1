"""Operations on documents against brute-force versions, over small rows with
nulls, empty and repeated texts, ties and a clashing extra column."""

import hashlib
import math
import os
import random
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from quarry.llm import fingerprints, language_model, near_duplicates, source_mixing, token_files, token_lengths, toxicity
from quarry.llm.sentencepiece_nbest import Segmenter, encode_documents, model_file
from quarry.llm.storage import new_folder

SCHEMA = "doc_id long, text string, source string, n_chars long, component string, size string"


def _texts():
    rng = random.Random(5)
    words = ["".join(rng.choices("abcdefgh", k=rng.randint(2, 7))) for _ in range(400)]
    passage = " ".join(rng.choices(words, k=60))
    base = rng.choices(words, k=90)
    edited = [*base[:40], "new", *base[41:]]
    return [
        None, "", " \t\n", "one two", "One  TWO", " ".join(base), " ".join(base).upper(), " ".join(edited),
        " ".join([*rng.choices(words, k=30), passage]), " ".join([passage, *rng.choices(words, k=50)]),
        "Ünïcode ▁ \U0001f600 end.", "x" * 5000, " ".join(rng.choices(words, k=4000)),
    ]


@pytest.fixture(scope="module")
def rows():
    return [(i, text, ["b", None, "a"][i % 3], 1, "x", "y") for i, text in enumerate(_texts())]


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame([*rows, (None, "one two", "a", 1, "x", "y")], SCHEMA)


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


def _words(text):
    return (text or "").encode().lower().split()


def _shingles(text, width):
    words = _words(text)
    return {tuple(words[i : i + width]) for i in range(max(1, len(words) - width + 1))} if words else set()


def test_near_duplicate_groups(docs, empty, rows):
    got = {r.doc_id: (r.n_shingles, r.component_id, r.kept) for r in near_duplicates.near_duplicate_groups(docs, 4).collect()}
    group = {}
    sets = {i: _shingles(text, 4) for i, text, *_ in rows}
    for i in sets:  # groups here are stars around their first document
        group[i] = next((j for j in sets if j < i and group[j] == j and sets[i] and 5 * len(sets[i] & sets[j]) >= 4 * len(sets[i] | sets[j])), i)
    assert {i: got[i] for i in sets} == {i: (len(sets[i]), group[i], group[i] == i) for i in sets}
    assert got[None] == (1, None, True)
    assert near_duplicates.near_duplicate_groups(empty).collect() == []


def test_links_inside_a_large_group_on_one_template(spark):
    rng = random.Random(8)
    template = [f"t{i}" for i in range(300)]

    def filled(i, own=60):
        return [*template, *(f"d{i}w{k}" for k in range(own))]

    texts = [filled(i) for i in range(600)]  # any two are alike by 0.71
    pairs = {(i, i + 300) for i in rng.sample(range(300), 12)}
    for a, b in pairs:
        texts[b] = [*texts[a][:-20], *(f"d{b}w{k}" for k in range(20))]
    made = spark.createDataFrame([(i, " ".join(x)) for i, x in enumerate(texts)], "doc_id long, text string")
    got = near_duplicates.near_duplicate_groups(made, 4).where("not kept").collect()
    assert {(r.component_id, r.doc_id) for r in got} == pairs


def test_mix_meets_targets(spark, empty):
    rng = random.Random(1)
    made = [(i, "w " * rng.randint(0, 80), rng.choice(["a", "b", "c", "", None])) for i in range(3000)]
    docs = spark.createDataFrame(made, "doc_id long, text string, source string")
    got = source_mixing.mix_copies(docs).collect()
    size = Counter()
    for _, text, source in made:
        size[source] += len(text.split())
    weight = dict(zip(["", "a", "b", "c", None], [5, 2, 1, 5, 2]))
    full, total = set(), 1.5 * sum(size.values())
    while True:
        level = (total - sum(2 * size[s] for s in full)) / sum(weight[s] for s in size if s not in full)
        more = {s for s in size if s not in full and level * weight[s] > 2 * size[s]}
        if not more:
            break
        full |= more
    target = {s: 2 * size[s] if s in full else level * weight[s] for s in size}
    source, taken = {i: s for i, _, s in made}, Counter()
    for r in got:
        assert r.target == pytest.approx(target[source[r.doc_id]]) and 0 <= r.taken <= 2 * r.size
        taken[source[r.doc_id]] += r.taken
    assert all(abs(taken[s] - target[s]) <= 2 for s in size)
    assert sorted(got) == sorted(source_mixing.mix_copies(docs.repartition(7)).collect())
    assert source_mixing.mix_copies(empty).collect() == []


def test_toxicity_catches_unseen_misspellings():
    # made-up insults and harmless words, only for this test
    rng = random.Random(2)
    plain = ["".join(rng.choices("aeiourstln", k=rng.randint(3, 8))) for _ in range(300)]
    insult = ["grumblefink", "zoddwick"]

    def text(bad):
        words = rng.choices(plain, k=60)
        return " ".join([*words[:30], *([bad] if bad else []), *words[30:]])

    texts = [text(rng.choice(insult) if i % 2 else None) for i in range(400)]
    model = toxicity.fit_toxicity(texts, [i % 2 for i in range(400)])
    new = [text("grumblefinks" if i % 2 else None) for i in range(200)]
    right = (toxicity.score_texts(model, pa.array(new)) >= toxicity.THRESHOLD) == (np.arange(200) % 2 == 1)
    assert right.mean() >= 0.9
    assert toxicity.score_texts(model, pa.array([None, "", "  "], pa.string())).max() < 0.7


def test_toxicity_learns_from_the_end_of_long_texts(spark):
    # made-up insult and harmless words, only for this test
    rng = random.Random(4)
    plain = ["".join(rng.choices("aeiourstln", k=rng.randint(3, 8))) for _ in range(300)]

    def text(size, bad):
        words = rng.choices(plain, k=size)
        return " ".join([*words[:-8], "grumblefink" if bad else "aeiou", *words[-8:]])

    made = [(i, text(4000, i % 2), i % 2) for i in range(200)]
    assert min(x.find("grumblefink") for _, x, bad in made if bad) > 20_000
    rows = spark.createDataFrame(made, "doc_id long, text string, toxic int")
    model = toxicity.learn_toxicity(rows.select("doc_id", "text"), rows.select("doc_id", "toxic"))
    score = toxicity.score_texts(model, pa.array([text(4000, i % 2) for i in range(100)]))
    assert score[1::2].min() > score[::2].max()


def test_context_limits(docs, empty, rows):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    counts = token_lengths.token_counts(docs.where("doc_id is not null"), path)
    sizes = [len(token_lengths._encoding(path).encode_ordinary(text or "")) for _, text, *_ in rows]
    got = token_lengths.context_limits(counts).collect()
    assert {r.n_tokens for r in got} == set(sizes)
    for r in got:
        assert r.truncated_tokens == sum(min(n, r.n_tokens) for n in sizes)
        assert (r.fitting, r.longer) == (sum(n <= r.n_tokens for n in sizes), sum(n > r.n_tokens for n in sizes))
    assert token_lengths.context_limits(token_lengths.token_counts(empty, path)).collect() == []


def test_edited_fingerprints(docs, empty, rows):
    got = {r.doc_id: r for r in fingerprints.edited_fingerprints(docs.where("doc_id is not null")).collect()}
    texts = [text or "" for _, text, *_ in rows]
    for i, text in enumerate(texts):
        edited = text[: len(text) - len(text) // 3] + texts[i - 1][: len(text) // 3]
        assert got[i].edited_sha256 == hashlib.sha256(edited.encode()).hexdigest() and got[i].n_chars == len(text)
    assert got[0].fingerprint == got[1].fingerprint == "" and got[12].near_edited > 0.4 > got[12].near_next
    assert len(fingerprints.edited_fingerprints(docs).collect()) == len(rows) + 1
    assert fingerprints.edited_fingerprints(empty).collect() == []


def test_winnowing_keeps_a_hash_of_every_shared_passage():
    rng = random.Random(3)
    shared = "".join(rng.choices("abcdef ", k=fingerprints.GRAM + fingerprints.WINDOW - 1))
    one, two = ("".join(rng.choices("ghijk", k=300)) + shared + "".join(rng.choices("lmnop", k=n)) for n in (200, 90))
    (a, _), (b, _) = fingerprints.winnow([one, two])
    assert set(a) & set(b)


def test_fingerprints_take_ids_of_any_spread(spark, monkeypatch):
    monkeypatch.setattr(fingerprints, "RANGE_ROWS", 2)
    ids = [-(1 << 63) + 1, -5, 0, 7, (1 << 63) - 1]
    texts = ["".join(random.Random(i).choices("abc ", k=90)) for i in ids]
    got = fingerprints.edited_fingerprints(spark.createDataFrame(list(zip(ids, texts)), "doc_id long, text string"))
    want = {i: hashlib.sha256((text[:60] + texts[n - 1][:30]).encode()).hexdigest() for n, (i, text) in enumerate(zip(ids, texts))}
    assert {r.doc_id: r.edited_sha256 for r in got.collect()} == want


def test_backoff_scores(docs, empty, rows):
    got = {r.doc_id: r.log_score for r in language_model.backoff_scores(docs.where("doc_id is not null")).collect()}
    words = [_words(text) for _, text, *_ in rows]
    ones, twos = Counter(w for x in words for w in x), Counter(p for x in words for p in zip(x, x[1:]))
    for i, x in enumerate(words):
        one, two, score, rest = Counter(x), Counter(zip(x, x[1:])), 0.0, sum(ones.values()) - len(x)
        for before, word in zip([None, *x], x):
            pair = twos[before, word] - two[before, word]
            if pair > 0:
                score += math.log(pair / (ones[before] - one[before]))
            elif ones[word] > one[word]:
                score += math.log((0.4 if before else 1) * (ones[word] - one[word]) / rest)
            else:
                score += math.log(0.16 / rest)
        assert got[i] == pytest.approx(score)
    assert language_model.backoff_scores(empty).collect() == []


def test_document_scores_see_two_words_of_context(spark, scratch):
    made = [(i, "a b c" if i < 3 else "x b d") for i in range(6)]
    spark.createDataFrame(made, "doc_id long, text string").write.parquet(f"{scratch}/documents.parquet")
    # only the first word is uncertain: after "a b" there is always "c"
    assert all(r.log_score == pytest.approx(math.log(2 / 15)) for r in language_model.document_scores(spark, scratch).collect())


def test_counted_n_grams_travel_in_few_bytes():
    for values in ([], [0], [1, 255], [256, 0, 1], [1 << 62, 5]):
        assert language_model._unpacked(language_model._packed(np.array(values, np.int64))).tolist() == values
    rng = random.Random(3)
    text = " ".join(str(rng.randrange(1 << 30)) for _ in range(200_000))
    block = pa.table({"doc_id": [1], "text": [text], "block": [0]})
    sent = language_model._counted(3, 2)(block)
    assert sum(len(plane) for name in ("grams", "counts") for planes in sent[name].to_pylist() for plane in planes) < 6 * 600_000


def test_token_files_round_trip(spark, docs, empty, rows):
    from tokenizers import Tokenizer

    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    folder = new_folder(spark, "tokens")
    token_files.write_token_files(docs.where("doc_id is not null"), folder, path)
    got = {r.doc_id: (r.start, r.n_tokens, r.ids_crc32) for r in token_files.read_token_files(spark, folder).collect()}
    tokenizer, start = Tokenizer.from_file(path), 0
    for i, text, *_ in rows:
        ids = np.array([*tokenizer.encode(text or "", add_special_tokens=False).ids, 1], "<u4")
        assert got[i] == (start, len(ids), zlib.crc32(ids.tobytes()))
        start += len(ids)
    folder = new_folder(spark, "tokens")
    token_files.write_token_files(empty, folder, path)
    assert token_files.read_token_files(spark, folder).collect() == []


def test_words_encoded_together_keep_their_own_ids(monkeypatch):
    """Also next to the mark that stands between them (texts are made up), and
    when known words are forgotten between two texts."""
    from tokenizers import Tokenizer

    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    texts = ["", " one  two\x0bthree. ", f"one{token_files.MARK} {token_files.MARK} four", "It's 12\u0301 \u03a3\u03b1\u03c2 <|endoftext|>", " "]
    tokenizer = Tokenizer.from_file(path)
    right = [np.array(tokenizer.encode(text, add_special_tokens=False).ids, "<u4").tobytes() for text in texts]
    monkeypatch.setattr(token_files, "KNOWN_WORDS", 4)
    assert token_files.encode_texts(pa.array(texts), path) == right
    assert [token_files.encode_texts(pa.array([text]), path)[0] for text in texts] == right


def test_wavelet_matrix():
    ids = np.random.default_rng(0).integers(0, 300, 3000)
    matrix = token_files.WaveletMatrix.build(ids)
    assert (matrix.ids() == ids).all() and all(matrix[i] == ids[i] for i in range(0, 3000, 97))
    assert matrix.count(7, 100, 2500) == (ids[100:2500] == 7).sum() and matrix.count(5000, 0, 3000) == 0
    assert [matrix.find(7, n) for n in range(3)] == np.flatnonzero(ids == 7)[:3].tolist() and matrix.find(7, 3000) == -1


def test_segmentations(docs, empty, rows):
    segmenter = Segmenter(model_file(), 5)

    def all_ways(text):
        if not text:
            return [0.0]
        return [segmenter.pieces[text[:k]][1] + rest for k in range(1, len(text) + 1) if text[:k] in segmenter.pieces for rest in all_ways(text[k:])]

    _, best, others = segmenter.encode(" hot tea cup")
    assert [best, *(x["score"] for x in others)] == pytest.approx(sorted(all_ways(" hot tea cup"), reverse=True)[:5])
    got = encode_documents(docs, model_file()).collect()
    assert len(got) == len(rows) + 1 and all(r.exact for r in got)
    assert encode_documents(empty, model_file()).collect() == []


def test_segmentations_of_a_long_run_without_spaces():
    segmenter = Segmenter(model_file(), 3)
    run = "".join(random.Random(6).choices(["tea", "hot", "cup", "日本", "x"], k=4000))
    best = [[0.0]] + [[] for _ in run]  # the three best scores up to every place
    for end in range(1, len(run) + 1):
        ways = [a + segmenter.pieces[run[i:end]][1] for i in range(max(0, end - 40), end) if run[i:end] in segmenter.pieces for a in best[i]]
        if run[end - 1] not in segmenter.pieces:
            ways += [a + segmenter._spelt(run[end - 1])[1] for a in best[end - 1]]
        best[end] = sorted(ways, reverse=True)[:3]
    ids, score, others = segmenter.encode(run)
    assert [score, *(x["score"] for x in others)] == pytest.approx(best[-1], rel=1e-12)
    assert segmenter.decode(ids) == run
    for other in others:
        (change,) = other["changes"]
        assert change["pieces"] != ids.tolist() and segmenter.decode(np.array(change["pieces"])) == run
