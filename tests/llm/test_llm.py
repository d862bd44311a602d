"""The jobs for training data against plain versions of the same rules, on made-up rows."""

import hashlib
import os
import random

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from keyedframe.llm import (
    bpe,
    decontaminate,
    jobs,
    language,
    line_dedup,
    near_duplicates,
    quality,
    token_store,
    url_filter,
    vector_search,
    warc,
)

DOC = "doc_id long, text string, lang string, source string, n_chars long, score string"


@pytest.fixture(scope="module")
def vocabulary():
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def sentence(rng, n, letters="abcdefgh"):
    return " ".join("".join(rng.choices(letters, k=rng.randint(2, 6))) for _ in range(n))


def documents(spark, rows):
    full = [(i, t, "en", f"s{(i or 0) % 7}", None if t is None else len(t), "own") for i, t in rows]
    return spark.createDataFrame(full, DOC)


ODD = [(None, "a b"), (1, None), (2, ""), (3, " \n\t "), (3, " \n\t "), (4, "x" * 50_000), (5, "1 2 ½ ²")]


def test_encoding_equals_the_library(spark, vocabulary):
    rng, library = random.Random(1), Tokenizer.from_file(vocabulary)
    parts = ["a", "é", " ", "  ", "\n", "'s", "'", "!", "ß", "9", "½", "中", "　", "\xa0", "<|endoftext|>", "tion", "😀"]
    texts = ["".join(rng.choices(parts, k=rng.randint(0, 25))) for _ in range(3000)]
    wanted = [library.encode(t, add_special_tokens=False).ids for t in texts]
    one_by_one = map(bpe.forced_encoder(vocabulary).encode, texts)
    for encoded in (one_by_one, bpe.library_encoder(vocabulary).encode_all(texts)):
        assert [np.frombuffer(ids, "<u4").tolist() for ids in encoded] == wanted
    rows = bpe.encode_texts(documents(spark, ODD), vocabulary).collect()
    assert sorted(r.decoded for r in rows) == sorted(t or "" for _, t in ODD)


def test_columns_are_encoded_in_parts(vocabulary, monkeypatch):
    monkeypatch.setattr(bpe, "PART_BYTES", 300)
    monkeypatch.setattr(bpe, "KEPT_BYTES", 2000)
    rng, library = random.Random(11), Tokenizer.from_file(vocabulary)
    texts = [None, "", " ", " a", "a\n", "b a\n\n", "x" * 900 + " y", "a  b", None]
    texts += [sentence(rng, rng.randint(1, 30), "abcdé9.,\n'") for _ in range(300)]
    encoder = bpe.library_encoder(vocabulary)
    for column in (pa.array(texts), pa.array(texts)[5:40], pa.array(texts)[:0]):
        wanted = [library.encode(t or "", add_special_tokens=False).ids for t in column.to_pylist()]
        assert [np.frombuffer(ids, "<u4").tolist() for ids in encoder.encode_all(column)] == wanted


def test_packed_blocks_give_back_any_range(tmp_path):
    rng = np.random.default_rng(3)
    ids = np.where(rng.random(5000) < 0.05, 50_000, rng.integers(0, 300, 5000)).astype("<u4")
    from keyedframe.llm.storage import new_file, open_file

    with new_file(str(tmp_path / "a.tokens")) as out:
        writer = token_store.TokenWriter(out)
        for doc, part in enumerate(np.array_split(ids, 13)):
            writer.add(doc, part.tobytes())
        writer.close()
    with open_file(str(tmp_path / "a.tokens")) as file:
        reader = token_store.TokenReader(file)
        for start, stop in [(0, 5000), (0, 0), (127, 129), (4990, 5000), (1000, 1001)]:
            assert reader.read(start, stop).tolist() == ids[start:stop].tolist()
        assert np.concatenate([part for _, part in reader.documents()]).tolist() == ids.tolist()


def test_token_files_keep_the_order_of_documents(spark, vocabulary):
    rows = token_store.read_tokens(token_store.write_tokens(documents(spark, ODD), vocabulary)).orderBy("start").collect()
    assert [r.doc_id for r in rows] == [None, 1, 2, 3, 3, 4, 5]
    assert [r.start for r in rows] == np.cumsum([0, *[r.n_tokens for r in rows[:-1]]]).tolist()
    assert token_store.read_tokens(token_store.write_tokens(documents(spark, []), vocabulary)).count() == 0


def test_languages_of_unseen_texts(spark):
    rng = random.Random(2)
    rows = [(i, sentence(rng, 12, "abcdef" if i % 2 else "mnopqr")) for i in range(200)]
    docs = spark.createDataFrame([(i, t, "x" if i % 2 else "y") for i, t in rows], "doc_id long, text string, lang string")
    model = language.learn_languages(docs.where("doc_id < 150"))
    found = language.predict_languages(docs.where("doc_id >= 150"), model).collect()
    assert len(found) == 50 and all(r.lang_pred == r.lang and 0.5 <= r.score <= 1 for r in found)
    odd = {r.text: r.lang_pred for r in language.predict_languages(documents(spark, ODD), model).collect()}
    assert odd[None] == odd[""] == odd["1 2 ½ ²"] == "und"
    empty = language.learn_languages(docs.limit(0))
    assert {r.lang_pred for r in language.predict_languages(docs, empty).collect()} == {"und"}


def test_languages_are_predicted_once_under_a_filter(spark, tmp_path):
    documents(spark, [(i, "ab cd" if i % 2 else "mn op") for i in range(20)]).write.parquet(str(tmp_path / "docs"))
    docs = spark.read.parquet(str(tmp_path / "docs"))
    known = language.predict_languages(docs, language.learn_languages(docs)).where("lang_pred <> 'und'")
    plan = known._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("ArrowEvalPython") == 1 and known.count() == 20


def test_quality_of_unseen_texts(spark):
    rng = random.Random(3)
    rows = [(i, sentence(rng, 40) if i % 3 else sentence(rng, 40).replace(" ", "!! ").upper()) for i in range(300)]
    docs = documents(spark, rows)
    labels = spark.createDataFrame([(i, int(i % 3 > 0)) for i in range(200)], "doc_id long, quality int")
    model = quality.learn_quality(docs, labels)
    scores = {r.doc_id: r.score for r in quality.score_quality(docs, model).collect()}
    assert min(scores[i] for i in range(200, 300) if i % 3) > max(scores[i] for i in range(200, 300) if not i % 3)
    assert all(0 <= r.score <= 1 for r in quality.score_quality(documents(spark, ODD), model).collect())


def test_linear_sum_of_pairs_equals_the_double_sum():
    rng = np.random.default_rng(5)
    model = quality.FactorisationMachine(0.3, rng.normal(size=quality.FEATURES), rng.normal(size=(quality.FEATURES, 3)))
    rows = [quality.features(text, None) for text in ("One two, two THREE!", "", None, "1 | 2\n\n| 3")]
    for (numbers, values), found in zip(rows, model.raw(*quality.together(rows))[0], strict=True):
        own = range(len(numbers))
        pairs = sum(model.vectors[numbers[i]] @ model.vectors[numbers[j]] * values[i] * values[j] for i in own for j in own if i < j)
        assert found == pytest.approx(0.3 + model.weights[numbers] @ values + pairs)


def test_near_duplicates_equal_a_comparison_of_all_pairs(spark):
    rng = random.Random(4)
    rows = [(i, sentence(rng, rng.randint(1, 60))) for i in range(60)]
    for i in range(60, 160):  # copies with a few words changed, of which many lie near the threshold
        words = rows[rng.randrange(i)][1].split()
        for _ in range(rng.randint(0, 2)):
            words[rng.randrange(len(words))] = "new"
        rows.append((i, " ".join(words)))

    def shingles(text):
        words = (text or "").lower().split()
        return {tuple(words[k : k + 5]) for k in range(max(1, len(words) - 4))} if words else set()

    sets, group = [shingles(t) for _, t in rows], list(range(len(rows)))
    for i in range(len(rows)):
        for j in range(i):
            if sets[i] and 100 * len(sets[i] & sets[j]) >= 75 * len(sets[i] | sets[j]):
                low, high = sorted((group[i], group[j]))
                group = [low if g == high else g for g in group]
    found = near_duplicates.find_near_duplicates(documents(spark, rows)).collect()
    assert {r.doc_id: r.component_id for r in found} == {i: group[i] for i, _ in rows}
    odd = near_duplicates.find_near_duplicates(documents(spark, ODD)).collect()
    assert len(odd) == len(ODD) and all(r.kept for r in odd)


def test_copies_of_one_text_are_compared_once(spark, monkeypatch):
    rng = random.Random(9)
    text = sentence(rng, 60)
    rows = [(None, text)] * 50 + [(i, f"{text} {sentence(rng, 2)}") for i in range(30)]
    compared, pairs = [], near_duplicates.similar_pairs
    monkeypatch.setattr(near_duplicates, "similar_pairs", lambda a, sets: compared.append(sets.count()) or pairs(a, sets))
    found = near_duplicates.find_near_duplicates(documents(spark, rows)).collect()
    assert compared == [31] and len(found) == 80 and {r.component_id for r in found} == {0}


def test_vector_search_finds_most_true_neighbours(spark):
    rng = np.random.default_rng(5)
    vectors = rng.normal(size=(3000, 16)).astype(np.float32)
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)]
    odd = [(None, [1.0] * 16), (9000, None), (9001, [0.0] * 16), (9002, [float("nan")] * 16), (9003, [1.0])]
    table = spark.createDataFrame(rows + odd, "vec_id long, embedding array<float>")
    found = vector_search.nearest_neighbours(table, "vec_id % 100 = 0", 10).collect()
    exact = vectors.astype(float) @ vectors.astype(float).T
    np.fill_diagonal(exact, -np.inf)
    best = {(q, int(v)) for q in range(0, 3000, 100) for v in np.argsort(-exact[q])[:10]}
    assert len(found) == 300 and len(best & {(r.query_id, r.vec_id) for r in found}) >= 270
    assert vector_search.nearest_neighbours(table.limit(0), "vec_id % 100 = 0").count() == 0


def test_page_rules_and_host_links(spark):
    rows = [
        (1, "http://a.Good.org/fr/x?q", "see bad.example and b.org"),
        (2, "http://b.org/de/", ""),
        (3, "http://bad.example/", "x"),
        (4, "http://friend.example2/z", "go to bad.example now"),
        (5, None, None),
        (6, "nothing", "a.b"),
    ]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string")
    rules = [("allow", "org/fr/"), ("block", "bad.example/"), ("block", "org/fr/y")]
    found = {r.page_id: (r.host, r.path, r.rule, r.verdict) for r in url_filter.judge_pages(pages, rules).collect()}
    assert found == {
        1: ("a.good.org", "/fr/x", "org/fr/", "allow"),
        2: ("b.org", "/de/", None, "allow"),
        3: ("bad.example", "/", "bad.example/", "block"),
        4: ("friend.example2", "/z", None, "block"),  # names a blocked host
        5: ("", "", None, "allow"),
        6: ("", "", None, "allow"),
    }


def test_distrust_reaches_hosts_many_links_away(spark):
    rows = [(i, f"http://h{i}.example/", f"see h{i + 1}.example") for i in range(12)] + [(12, "http://h12.example/", "")]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string")
    found = url_filter.judge_pages(pages, [("block", "h12.example/")]).collect()
    assert len(found) == 13 and all(r.verdict == "block" for r in found)
    assert all(abs(r.distrust / (0.15 * 0.85 ** (12 - r.page_id)) - 1) < 0.001 for r in found)


def test_links_to_hosts_without_pages(spark):
    rows = [(1, "http://a.example/", "go to Shop.Bad.net"), (2, "http://b.example/", "go to good.bad.net"), (3, "http://c.example/", "x.org")]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string")
    rules = [("block", "net/"), ("allow", "good.bad.net/"), ("block", "org/fr/")]
    found = {r.page_id: (r.verdict, r.distrust > 0) for r in url_filter.judge_pages(pages, rules).collect()}
    assert found == {1: ("block", True), 2: ("allow", False), 3: ("allow", False)}


def test_archives_round_trip_and_survive_damage(spark, tmp_path):
    long = "<p>ä</p>" * 40
    rows = [(3, "u3", long), (1, "u1", long), (2, None, "short"), (4, "u4", "short"), (5, "u5", None)]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string")
    read, gaps = warc.read_archives(warc.write_archives(pages))
    found = {r.page_id: (r.record_type, r.refers_to, r.payload_bytes, r.payload_digest) for r in read.collect()}
    digest = lambda text: (len(text.encode()), hashlib.sha256(text.encode()).hexdigest())
    assert found[3] == ("revisit", 1, *digest(long)) and found[1] == ("response", None, *digest(long))
    assert found[4] == ("response", None, *digest("short")) and found[5] == ("response", None, *digest(""))
    assert gaps.count() == 0

    # Bytes of the second record are overwritten on purpose.
    for pack in (warc.member, bytes):
        parts = [pack(warc.page_record(str(i), "u", f"{i}".encode() * 300, "", None)) for i in range(4)]
        middle = len(parts[0]) + len(parts[1]) // 2
        data = bytearray(b"".join(parts))
        data[middle : middle + 8] = b"\0" * 8
        path = tmp_path / f"{pack.__name__}.warc"
        path.write_bytes(data)
        with warc.open_file(str(path)) as file:
            items = list(warc.read_records(file))
        assert [type(i).__name__ for i in items] == ["Record", "Gap", "Record", "Record"]
        assert (items[1].start, items[1].stop) == (len(parts[0]), len(parts[0]) + len(parts[1]))


def read_archive(tmp_path, data):
    path = tmp_path / "made-up.warc"
    path.write_bytes(data)
    with warc.open_file(str(path)) as file:
        return [(i.start, i.stop) if isinstance(i, warc.Gap) else warc.row_of("", i)[3] for i in warc.read_records(file)]


def test_members_with_many_records(tmp_path):
    rng = random.Random(4)
    parts = [warc.page_record(str(i), "u", rng.randbytes(rng.choice([9, 90_000])), "", None) for i in range(50)]
    whole = warc.member(b"".join(parts))
    assert read_archive(tmp_path, whole + warc.member(parts[3])) == [*range(50), 3]
    # Deliberately corrupted: one record inside the member, then the member itself near its end.
    inner = warc.member(b"".join([*parts[:7], parts[7].replace(b"WARC/1.1", b"WARC/9.9"), *parts[8:]]))
    assert read_archive(tmp_path, inner + warc.member(parts[3])) == [*range(7), *range(8, 50), (0, len(inner)), 3]
    cut = bytearray(whole)
    cut[len(cut) * 3 // 4 :] = bytes(len(cut) - len(cut) * 3 // 4)
    found = read_archive(tmp_path, bytes(cut) + warc.member(parts[3]))
    assert found[:-2] == list(range(len(found) - 2)) and len(found) > 20
    assert found[-2:] == [(0, len(cut)), 3]


def test_false_lengths_of_records(tmp_path):
    parts = [warc.page_record(str(i), "u", bytes(100 + i), "", None) for i in range(5)]
    # Deliberately corrupted lengths: beyond the file, and within it.
    for false in (b"Content-Length: 99999999999", b"Content-Length: 700"):
        start, end = parts[1].index(b"Content-Length"), parts[1].index(b"\r\n\r\n")
        bad = parts[1][:start] + false + parts[1][end:]
        gap = (len(parts[0]), len(parts[0]) + len(bad))
        assert read_archive(tmp_path, b"".join([parts[0], bad, *parts[2:]])) == [0, gap, 2, 3, 4]
    odd = warc.parse(parts[0].replace(b"Payload-Length: 100", b"Payload-Length: 1e2").replace(b"response\r\nWARC", b"revisit\r\nWARC"))
    assert warc.row_of("", odd[0])[5] is None


def test_header_names_of_archives_ignore_case():
    data = warc.page_record("7", "u", b"text", "", None)
    head, end, content = data.partition(b"\r\n\r\n")
    version, *lines = head.split(b"\r\n")
    lower = b"\r\n".join([version, *(b":".join([n.lower(), v]) for n, v in (line.split(b":", 1) for line in lines))])
    record, length = warc.parse(lower + end + content)
    assert length == len(data) and warc.row_of("p", record) == warc.row_of("p", warc.parse(data)[0])
    assert warc.row_of("p", record)[3:5] == (7, "u")


def test_lines_of_many_sites_go_and_copies_stay(spark):
    rng = random.Random(6)
    copy = "\n".join(sentence(rng, 8) for _ in range(4))
    rows = [(i, f"{sentence(rng, 8)}\nall rights reserved\n{sentence(rng, 8)}") for i in range(20)]
    rows += [(i, copy) for i in range(20, 40)] + ODD
    found = line_dedup.remove_boilerplate(documents(spark, rows)).collect()
    texts = {r.doc_id: r for r in found if r.doc_id is not None and r.doc_id >= 6 or r.doc_id == 0}
    assert len(found) == len(rows)
    assert all("reserved" not in texts[i].text and texts[i].n_chars == len(texts[i].text) for i in range(6, 20))
    assert all(texts[i].text == copy and texts[i].removed_lines == 0 for i in range(20, 40))


def test_blank_lines_stay(spark):
    rng = random.Random(8)
    rows = [(i, f"{sentence(rng, 8)}\r\n\r\n\t\n{sentence(rng, 8)}") for i in range(20)]
    docs = documents(spark, rows).withColumnRenamed("score", "found")
    found = line_dedup.remove_boilerplate(docs).collect()
    assert sorted((r.doc_id, r.text, r.found) for r in found) == [(i, text, "own") for i, text in rows]


def test_languages_are_compared_in_parts(spark, monkeypatch):
    rng = random.Random(9)
    alphabets = {"v": "abcd", "w": "efgh", "x": "ijkl", "y": "mnop", "z": "qrst"}
    rows = [(i, sentence(rng, 9, letters), lang) for i, (lang, letters) in enumerate(list(alphabets.items()) * 20)]
    docs = spark.createDataFrame([*rows, (999, "ab" * 150_000, "v")], "doc_id long, text string, language string")
    labelled = docs.withColumnRenamed("language", "lang")

    def predicted():
        found = language.predict_languages(docs, language.learn_languages(labelled)).collect()
        assert all(r.lang_pred == r.language for r in found)
        return {r.doc_id: round(r.score, 6) for r in found}

    whole = predicted()
    monkeypatch.setattr(language, "AT_ONCE", 2)
    monkeypatch.setattr(language, "COUNTED", 1)
    assert predicted() == whole


def test_notices_go_wherever_they_stand(spark):
    rng = random.Random(7)
    menu, licence = "home\nnews\ncontact", "free to copy\nfree to change\nno warranty"
    own = [[sentence(rng, 12) for _ in range(2)] for _ in range(20)]
    rows = [(i, f"{menu}\n{a}\n\nwe use cookies\n\n{b}\n{licence}") for i, (a, b) in enumerate(own)]
    found = {r.doc_id: r for r in line_dedup.remove_boilerplate(documents(spark, rows)).collect()}
    assert {i: r.text for i, r in found.items()} == {i: f"{a}\n\n\n{b}" for i, (a, b) in enumerate(own)}
    assert all(r.removed_lines == 7 for r in found.values())
    few = [(i % 4, text) for i, text in rows]  # on four sites only
    assert all(r.removed_lines == 0 for r in line_dedup.remove_boilerplate(documents(spark, few)).collect())


def test_benchmark_passages_with_their_places(spark):
    item = "One, two three four five six seven eight nine ten ELEVEN."
    rows = [(11, f"Été: x-{item.replace(' ', '  ')}! end"), (12, "one two three"), (13, "Short item?"), *ODD]
    items = spark.createDataFrame([(7, item), (8, "short ITEM"), (9, None), (10, "?!")], "item_id long, text string")
    found = {r.doc_id: r for r in decontaminate.find_test_items(documents(spark, rows), items).collect()}
    assert (found[11].n_words, found[11].n_hit, found[11].n_items) == (14, 11, 1)
    start, stop = found[11].spans[0]
    assert rows[0][1][start:stop].startswith("One") and rows[0][1][start:stop].endswith("ELEVEN")
    assert not found[12].contaminated and found[13].items_sha256 == hashlib.sha256(b"8").hexdigest()


@pytest.mark.parametrize("part_bytes", [500_000, 600])
def test_benchmark_passages_equal_a_search_for_every_window(spark, monkeypatch, part_bytes):
    rng = random.Random(11)
    monkeypatch.setattr(decontaminate, "PART_BYTES", part_bytes)
    items = [(i, sentence(rng, rng.choice([1, 3, 9, 10, 11, 60]), "ab")) for i in range(40)]
    items += [(None, "aa bb cc"), (3, None), (50, sentence(rng, 1500))]
    texts = [(at, " ".join(items[-1][1].split()[at : at + 10])) for at in range(980, 1005)]  # where a run ends
    for i in range(100, 160):
        (_, a), (_, b) = rng.sample(items[:40], 2)
        taken = " ".join(a.upper().split()[rng.randint(0, 5) :][: rng.randint(5, 30)])
        texts.append((i, f"{sentence(rng, 12)}, {taken}; {b} {sentence(rng, rng.randint(0, 9))} aa-bb cc"))
    table = spark.createDataFrame(items, "item_id long, text string")
    found = decontaminate.find_test_items(documents(spark, [*texts, *ODD]), table.union(table)).collect()
    if part_bytes == 600:
        assert len(decontaminate.deal_items(table)) > 3
    windows = []
    for item_id, text in items:
        own = decontaminate.words(text)
        windows += [(item_id, own[at : at + 10]) for at in range(max(1, len(own) - 9)) if own]
    by_id = {r.doc_id: r for r in found}
    for doc_id, text in texts:
        own = decontaminate.words(text)
        hit, ids = set(), set()
        for item_id, window in windows:
            for at in range(len(own) - len(window) + 1):
                if own[at : at + len(window)] == window:
                    hit |= set(range(at, at + len(window)))
                    ids.add(item_id)
        digest = hashlib.sha256(",".join(sorted(str(i) for i in ids - {None})).encode()).hexdigest()
        row = by_id[doc_id]
        assert (row.n_words, row.n_hit, row.n_items, row.items_sha256) == (len(own), len(hit), len(ids - {None}), digest)


def test_stages_decide_row_by_row(spark, tmp_path):
    rng = random.Random(8)
    a, b, c, d, item = (sentence(rng, 30) for _ in range(5))
    near = f"{a} end"
    rows = [(None, a), (None, a), (None, near), (None, b), (1, b), (1, b), (1, c), (1, d), (2, near), (None, None), (None, None)]
    kept = corpus_pipeline.keep_one_of_each_group(spark, documents(spark, rows), "").collect()
    wanted = [(2, near), (1, b), (1, c), (1, d), (None, None), (None, None)]
    assert sorted((r.doc_id, r.text) for r in kept if r.text) == sorted(w for w in wanted if w[1])
    assert len(kept) == len(wanted)

    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(str(tmp_path / "benchmark.parquet"))
    rows = [(None, item), (None, a), (3, item), (3, b), (None, None)]
    clean = corpus_pipeline.drop_test_passages(spark, documents(spark, rows), str(tmp_path)).collect()
    assert {(r.doc_id, r.text) for r in clean} == {(None, a), (3, b), (None, None)}


def test_folds_of_null_ids(spark):
    rows = spark.createDataFrame([(None,), (1,)], "doc_id long").select(jobs.in_fold("doc_id", 2, 4).alias("held_out"))
    assert rows.where("held_out is null").count() == 0
