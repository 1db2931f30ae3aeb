"""Corpus operators on small rows: brute force, round trips and odd input."""

import glob
import os
import random
import re
import time
import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

import corpus_pipeline
from pitchside.llm import (cover_tree, jaccard_join, license_scan, page_layouts, page_text,
                           pattern_packing, quality_ratio, token_planes, toxicity, unigram_pieces,
                           url_rules)
from pitchside.session import shared_dir


@pytest.fixture(scope="module")
def tokenizer_path():
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def test_urls(spark):
    urls = ["https://m.Example.org/en/12?x=1", "http://example.org/es/", "no scheme", None, "",
            "http://notexample.org/es/1", "http://shop.com/de/a#b", "ftp://a.net", "x://h?q/://z/p"]
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string").withColumn(
        "host", F.lit("clash"))
    spam = [(f"http://s{i % 3}.win.net/p/{i}", 1) for i in range(30)]
    fine = [(f"http://s{i % 3}.news.net/p/{i}", 0) for i in range(60)] + [(None, 1)]
    labelled = spark.createDataFrame(spam + fine, "url string, blocked int")
    got = {r.page_id: r for r in url_rules.judge_urls(pages, labelled).collect()}
    assert (got[0].host, got[0].path, got[0].rule) == ("m.example.org", "/en/12", "example.org/en/1")
    assert [got[i].rule for i in (1, 5, 6)] == ["example.org/es/", "org/", "com/de/"]
    assert [(got[i].host, got[i].path, got[i].verdict) for i in (2, 3, 4)] == [("", "", "allow")] * 3
    assert (got[8].host, got[8].path) == ("h", "")
    new = spark.createDataFrame([(1, "http://s1.win.net/p/x")], "page_id long, url string")
    assert url_rules.judge_urls(new, labelled).first().verdict == "block"
    assert url_rules.judge_urls(new, labelled.limit(0)).first().verdict == "allow"


def test_few_blocked_urls_among_many(spark):
    # Made-up sites: one with 12 blocked URLs, and 12 with one each that share a word.
    fine = [(f"http://site{i % 50}.com/p/{i}", 0) for i in range(12000)]
    spam = [(f"http://zorp.com/p/{i}", 1) for i in range(12)]
    spam += [(f"http://blarg-{chr(97 + i)}.com/p/{i}", 1) for i in range(12)]
    labelled = spark.createDataFrame(fine + spam, "url string, blocked int")
    urls = ["http://zorp.com/p/77", "http://blarg-z.com/p/5", "http://site1.com/p/5", "http://zorp.com/p/77", None]
    pages = spark.createDataFrame([(1, u) for u in urls], "page_id long, url string")
    got = sorted((r.host, r.verdict) for r in url_rules.judge_urls(pages, labelled, rules=()).collect())
    assert got == [("", "allow"), ("blarg-z.com", "block"), ("site1.com", "allow"),
                   ("zorp.com", "block"), ("zorp.com", "block")]


def test_long_hosts_are_told_apart(spark, no_documents):
    start = "a" * 210  # made-up hosts that differ only after 210 characters
    spam = [(f"http://{start}1.net/{i}", 1) for i in range(20)]
    fine = [(f"http://{start}2.net/{i}", 0) for i in range(40)]
    labelled = spark.createDataFrame(spam + fine, "url string, blocked int")
    pages = spark.createDataFrame([(1, f"http://{start}1.net/x"), (2, f"http://{start}2.net/x")],
                                  "page_id long, url string")
    got = {r.page_id: r.verdict for r in url_rules.judge_urls(pages, labelled, rules=()).collect()}
    assert got == {1: "block", 2: "allow"}
    assert url_rules.judge_urls(pages.limit(0), labelled).count() == 0


def test_quality(spark, odd_documents, no_documents):
    rng = random.Random(5)
    good = [" ".join(rng.choice("the red fox ran over a small hill".split()) for _ in range(60))
            for _ in range(40)]
    bad = [" ".join(w + "***" for w in t.split()) for t in good[:8]]  # deliberately spoiled text
    docs = spark.createDataFrame(list(enumerate(good + bad)), "doc_id long, text string")
    labels = spark.createDataFrame([(i, 1) for i in range(30)], "doc_id long, quality int")
    got = quality_ratio.judge_quality(docs, labels, max_repeated_percent=100).toPandas()
    assert list(got.sort_values("doc_id")["kept"]) == [True] * 40 + [False] * 8
    odd = quality_ratio.judge_quality(odd_documents, labels).toPandas().set_index("doc_id")
    for doc_id, text in odd_documents.select("doc_id", "text").where("doc_id >= 0").collect():
        words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
        where = {}
        for i in range(len(words) - 7):
            where.setdefault(tuple(words[i:i + 8]), []).append(i)
        covered = {j for at in where.values() if len(at) > 1 for i in at for j in range(i, i + 8)}
        lines = [x for x in (text or "").split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
        want = (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text or "")),
                len(lines) - len(set(lines)), len(covered))
        row = odd.loc[doc_id]
        assert tuple(row[["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]]) == want
        assert row.base_failed == (want[0] < 20 or 100 * want[4] > 30 * want[0])
    assert quality_ratio.judge_quality(no_documents, labels).count() == 0


@pytest.mark.parametrize("kind", ["byte", "bit"])
def test_planes_round_trip(kind):
    rng = np.random.default_rng(1)
    for n in (0, 1, 7, 8, 1000, 2049):
        ids = rng.integers(0, 2 ** 32, n, dtype=np.uint32)
        assert (token_planes.from_planes(token_planes.to_planes(ids, 1000, kind), n, 1000, kind)
                == ids).all()


def test_token_files(spark, odd_documents, no_documents, tokenizer_path, tmp_path):
    tokenizer = Tokenizer.from_file(tokenizer_path)
    token_planes.write_token_files(odd_documents, tokenizer_path, str(tmp_path / "a"), chunk_ids=50)
    got = token_planes.read_token_files(spark, str(tmp_path / "a")).collect()
    want, start = [], 0
    for doc_id, text in sorted(odd_documents.select("doc_id", "text").collect(),
                               key=lambda r: -1 if r.doc_id is None else r.doc_id):
        ids = tokenizer.encode(text or "", add_special_tokens=False).ids + [2]
        want.append((doc_id, start, np.array(ids, "<u4").tobytes()))
        start += len(ids)
    assert sorted(((r.doc_id, r.start, bytes(r.ids)) for r in got), key=lambda r: r[1]) == want
    token_planes.write_token_files(no_documents, tokenizer_path, str(tmp_path / "b"))
    assert token_planes.read_token_files(spark, str(tmp_path / "b")).count() == 0


def test_packing(spark, odd_documents, no_documents, tokenizer_path):
    got = pattern_packing.pack_documents(odd_documents, tokenizer_path, capacity=100,
                                         keep_ids=True).toPandas()
    assert (got["ids"].map(zlib.crc32) == got["ids_crc32"]).all()
    assert got.doc_id.isna().sum() == 1 and set(got.doc_id.dropna()) == set(range(9))
    for _, own in got.sort_values("offset").groupby("sequence_id"):
        assert list(own.offset) == [0, *own.length.cumsum()[:-1]] and own.length.sum() <= 100
    assert got.sequence_id.nunique() <= -(-got.length.sum() // 100) + 1
    tokenizer = Tokenizer.from_file(tokenizer_path)
    for doc_id, text in odd_documents.select("doc_id", "text").where("doc_id >= 0").collect():
        own = got[got.doc_id == doc_id].sort_values("piece")
        want = tokenizer.encode(text or "", add_special_tokens=False).ids + [0]
        assert np.frombuffer(b"".join(own["ids"]), "<u4").tolist() == want
        assert list(own.start) == [100 * k for k in range(len(own))]
        assert list(own.length) == [len(want[k:k + 100]) for k in own.start]
    assert pattern_packing.pack_documents(no_documents, tokenizer_path).count() == 0


def test_packing_plan_holds_the_histogram():
    rng = np.random.default_rng(2)
    lengths, counts = np.unique(np.minimum(512, rng.lognormal(5, 1, 20000).astype(int) + 1),
                                return_counts=True)
    plan = pattern_packing.pack_lengths(dict(zip(lengths.tolist(), counts.tolist())), 512)
    held = np.zeros(513, int)
    for pattern, repeats in plan:
        assert sum(n * length for length, n in pattern.items()) <= 512
        for length, n in pattern.items():
            held[length] += n * repeats
    assert (held[lengths] == counts).all() and held.sum() == counts.sum()
    assert sum(r for _, r in plan) <= 1.01 * -(-(lengths * counts).sum() // 512)


def test_pieces(odd_documents, no_documents):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    encoder, rng = unigram_pieces.PieceEncoder(path), random.Random(3)

    def whole(text):  # a search that keeps every path
        best = [(0.0, [])]
        for end in range(1, len(text) + 1):
            top = (best[end - 1][0] + encoder.unknown,
                   best[end - 1][1] + [encoder.bytes[b] for b in text[end - 1].encode()])
            for start in range(end - 1, -1, -1):
                found = encoder.pieces.get(text[start:end])
                if found and best[start][0] + found[0] >= top[0]:
                    top = (best[start][0] + found[0], best[start][1] + [found[1]])
            best.append(top)
        return best[-1][1]

    for _ in range(60):
        text = "".join(rng.choice("abcdetionshr é▁▁日🎉") for _ in range(rng.randrange(150)))
        assert list(encoder.stream(text)) == whole(text)
    # Made-up runs without spaces: Chinese characters, digits, and letters that pieces join.
    for signs, n in (("的一是不了人我在有他这中大来上国", 5000), ("0123456789", 5000), ("etaoin", 3000)):
        text = "".join(rng.choice(signs) for _ in range(n))
        ids = np.frombuffer(next(encoder.encode([text])), "<u4").tolist()
        assert ids == list(encoder.stream(unigram_pieces.SPACE + text)) and encoder.decode(ids) == text
    assert max(map(len, encoder.known)) <= 64
    # Made-up words with shared beginnings are searched together, and no character they share twice.
    words = {"".join(rng.choice("aet.&é日🎉") for _ in range(rng.randrange(1, 9))) for _ in range(3000)}
    words |= {"to.&&&", "to.&&&&", "to.", "to"}
    looked_up, fresh = [], unigram_pieces.PieceEncoder(path)

    class Counted(dict):
        def get(self, text):
            looked_up.append(text)
            return super().get(text)

    fresh.endings = Counted(fresh.endings)
    ids = np.frombuffer(next(fresh.encode([" ".join(sorted(words))])), "<u4").tolist()
    together = len(looked_up)
    alone = b"".join(fresh.stretch_ids(unigram_pieces.SPACE + w) for w in sorted(words))
    assert ids == np.frombuffer(alone, "<u4").tolist()
    looked_up.clear()
    for word in words:
        list(fresh.stream(unigram_pieces.SPACE + word))
    assert together < len(looked_up) / 2
    own = SentencePieceProcessor(model_file=path)
    for text in ("The river runs over the stones.", "There is a small house near the water.",
                 "We read the whole book in one day, and then we talked about it."):
        assert np.frombuffer(next(encoder.encode([text])), "<u4").tolist() == own.encode(text)
    got = unigram_pieces.encode_pieces(odd_documents, path).toPandas()
    assert len(got) == 10 and got.round_trip.all()
    assert unigram_pieces.encode_pieces(no_documents, path).count() == 0


def components(texts, size, percent):
    sets = {}
    for i, text in texts:
        words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        n = min(size, len(words))
        sets[i] = {tuple(words[k:k + n]) for k in range(len(words) - n + 1)} if n else set()
    root = {i: i for i in sets}

    def find(i):
        while root[i] != i:
            i = root[i]
        return i

    for a in sets:
        for b in sets:
            if a < b and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b]) > 0:
                x, y = sorted((find(a), find(b)))
                root[y] = x
    return {i: (len(sets[i]), find(i)) for i in sets}


@pytest.mark.parametrize("size,percent", [(3, 90), (5, 80)])
def test_near_copies_equal_brute_force(spark, size, percent):
    rng = random.Random(percent)
    words = [f"w{i}" for i in range(300)]
    passage = [rng.choice(words) for _ in range(55)]
    base = [[rng.choice(words) for _ in range(n)] for n in (12, 30, 150)]
    texts = []
    for _ in range(260):  # copies of copies with few and many changes, and a common passage
        text = list(rng.choice(base))
        for _ in range(rng.choice((0, 1, 1, 2, 3, 5, 9))):
            text[rng.randrange(len(text))] = rng.choice(words)
        if rng.random() < 0.2:
            base.append(text)
        texts.append(" ".join(text))
    texts += [" ".join(passage + [rng.choice(words) for _ in range(60)]) for _ in range(40)]
    rows = list(enumerate(texts))
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in
           jaccard_join.group_near_copies(docs, size, percent).collect()}
    assert got == components(rows, size, percent)


@pytest.mark.parametrize("percent", [60, 80, 90])
@pytest.mark.parametrize("frequent", [0, 0.3, 0.9, 1])
def test_near_copies_share_enough_keys(percent, frequent):
    rng = np.random.default_rng(9)
    counts = np.where(rng.random(jaccard_join.BUCKETS) < frequent, 10 ** 6, 1)
    counts[0] = 1  # the mean stays below the frequent buckets
    prefixes = jaccard_join.TokenPrefixes(percent, counts)
    if frequent == 1:
        prefixes.frequent = counts  # every token is frequent
    linked = 0
    for _ in range(3000):
        n = int(rng.integers(1, 90))
        a = rng.integers(0, 2 ** 63, n, dtype=np.uint64)
        cut = int(rng.integers(0, n // 3 + 1))
        b = np.concatenate([a[cut:], rng.integers(0, 2 ** 63, int(rng.integers(0, n // 4 + 1)), dtype=np.uint64)])
        common, union = len(np.intersect1d(a, b)), len(np.union1d(a, b))
        if common == union or 100 * common < percent * union:
            continue
        linked += 1
        (x, need_x), (y, need_y) = prefixes.keys(a), prefixes.keys(b)
        assert len(np.intersect1d(x, y)) >= max(need_x, need_y)
        assert abs(prefixes.level(len(a)) - prefixes.level(len(b))) <= 1
    assert linked > 100


def test_near_copies_write_less_than_twice_the_texts(spark):
    rng = random.Random(8)
    words = [f"{rng.choice('bdfgklmnprst')}{i}o" for i in range(3000)]  # made-up texts, each with a near copy
    texts = [[rng.choice(words) for _ in range(4000)] for _ in range(25)]
    rows = [(2 * i + k, " ".join([*text, *["end"] * k])) for i, text in enumerate(texts) for k in (0, 1)]
    runs = os.path.join(shared_dir(spark), "runs")
    before = set(glob.glob(f"{runs}/*"))
    got = jaccard_join.group_near_copies(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert all(r.component_id == r.doc_id // 2 * 2 for r in got)
    written = [f for run in set(glob.glob(f"{runs}/*")) - before
               for f in glob.glob(f"{run}/**/*.parquet", recursive=True) if os.path.isfile(f)]
    assert 0 < sum(map(os.path.getsize, written)) < 2 * sum(len(text) for _, text in rows)


def test_near_copies_of_odd_rows(odd_documents, no_documents):
    got = [tuple(r) for r in jaccard_join.group_near_copies(odd_documents).collect()]
    assert len(got) == 10 and {c for i, _, c in got if i in (5, 6)} == {5}
    assert {i: c for i, n, c in got if n == 0} == {0: 0, 1: 1, 2: 2}
    assert jaccard_join.group_near_copies(no_documents).count() == 0


def test_toxicity(spark, odd_documents, no_documents):
    rng = random.Random(4)
    plain = "the river runs over grey stones near an old mill".split()
    rows = []
    for i in range(300):  # made-up texts; "blarg" stands for an insult
        text = [rng.choice(plain) for _ in range(40)]
        if i % 5 == 0:
            text[rng.randrange(40)] = "blarg"
        rows.append((" ".join(text), int(i % 5 == 0)))
    labelled = spark.createDataFrame(rows, "text string, toxic int")
    model = toxicity.train_toxicity(labelled)
    held = spark.createDataFrame([("the old blarg mill",), ("the old grey mill",)], "text string")
    bad, good = [r[0] for r in held.select(toxicity.toxicity_column(F.col("text"), model)).collect()]
    assert bad > 0.5 > good
    scores = [r[0] for r in odd_documents.select(toxicity.toxicity_column(F.col("text"), model)).collect()]
    assert len(scores) == 10 and all(0 <= s <= 1 for s in scores)
    assert toxicity.train_toxicity(labelled.limit(0)).intercept < 0


def test_page_text(spark):
    pages = page_layouts.annotated_pages()
    for k in range(5):  # every layout and every element is known, but not together
        known = spark.createDataFrame([p for i, p in enumerate(pages) if i % 5 != k],
                                      "html string, main string")
        model = page_text.train_page_model(known)
        for html, main in pages[k::5]:
            assert page_text.main_text(html, model) == main
    model = page_text.train_page_model(page_layouts.annotated_frame(spark))
    source = ("<nav><a href=x>Menu</a></nav><article><p>Caf&eacute;  &amp;\n bar<br>one.<p>Two"
              "<script>'</p>'</script></article><!-- x --><footer>End</footer>")
    assert page_text.main_text(source, model) == "Café & bar one.\nTwo"
    odd = spark.createDataFrame([(1, "u", None), (2, None, ""), (3, "u", "<p")],
                                "page_id long, url string, html string")
    assert [r.n_chars for r in page_text.extract_pages(odd, model).orderBy("page_id").collect()][:2] == [0, 0]


@pytest.mark.parametrize("source", [
    "<a " * 300_000, "<" + "a" * 10 ** 6, '<div class="' * 90_000, "<!" * 500_000, "<script " * 120_000,
    "<div>" * 100_000 + "x", "<p><table>" + "<div>" * 100_000, "<b>" * 100_000 + "</i>" * 100_000])
def test_broken_pages_take_seconds(source):
    # Made-up pages of a megabyte of unclosed tags or 100,000 nested elements.
    model = page_text.PageModel({}, [(-1.0, -1.0, -1.0)] * 3, (-1.0, -1.0, -1.0))
    start = time.process_time()
    page_text.main_text(source, model)
    assert time.process_time() - start < 20


def test_no_pages(spark):
    model = page_text.PageModel({}, [(-1.0, -1.0, -1.0)] * 3, (-1.0, -1.0, -1.0))
    none = spark.createDataFrame([], "page_id long, url string, html string, text string")
    assert page_text.extract_pages(none, model).count() == 0


def test_vector_search(spark):
    rng = np.random.default_rng(6)
    centres = rng.normal(size=(5, 16))
    values = np.round(centres[rng.integers(0, 5, 900)] + 0.1 * rng.normal(size=(900, 16)), 1)
    rows = [(i, [float(x) for x in v]) for i, v in enumerate(values)]
    odd = [(1000, None), (1050, [1.0, None]), (1100, [float("nan")] * 16), (1150, [float("inf")] * 16)]
    frame = spark.createDataFrame(rows + odd, "vec_id long, embedding array<float>")
    own = frame.select("vec_id", cover_tree.whole_vector(F.col("embedding")).alias("vector"))
    got = sorted(map(tuple, cover_tree.search(own, F.col("vec_id") % 50 == 0, 5, block_rows=250).collect()))
    whole = np.floor(256 * values.astype(np.float32).astype(float))
    want = []
    for q in range(0, 900, 50):
        scores = whole @ whole[q]
        order = [i for i in np.lexsort((np.arange(900), -scores)) if i != q][:5]
        want += [(q, k + 1, i, int(scores[i])) for k, i in enumerate(order)]
    assert got == want
    assert cover_tree.search(own.limit(0), F.col("vec_id") % 50 == 0).count() == 0


def test_licences(spark):
    files = [(1, "a/LICENSE", "Released under the MIT License."), (2, "a/b/c.py", "print(1)"),
             (3, "a/b/d.py", "x\nLicensed under the Apache License, Version 2.0.\ny"), (4, "e.py", None),
             (5, "a/b/LICENSE", "This work is licensed under the GNU General Public License, version 3."),
             (6, None, "text"), (7, "a/z.py", ""), (8, "f.py", "my driving licence is lost")]
    frame = spark.createDataFrame(files, "doc_id long, path string, text string").withColumn(
        "licence", F.lit("clash"))
    got = {r.doc_id: (r.licence, r.inherited_from) for r in license_scan.scan_licences(frame).collect()}
    assert got == {1: ("MIT", None), 2: ("GPL-3.0", "a/b/LICENSE"), 3: ("Apache-2.0", None),
                   4: (None, None), 5: ("GPL-3.0", None), 6: (None, None), 7: ("MIT", "a/LICENSE"),
                   8: (None, None)}
    assert license_scan.scan_licences(frame.limit(0)).count() == 0


MIT_FILE = """MIT License

Copyright (c) 2021 Quillfeather Made-Up Software and contributors

Permission is hereby granted, free of charge, to any person obtaining a copy
of this software and associated documentation files (the "Software"), to deal
in the Software without restriction, including without limitation the rights
to use, copy, modify, merge, publish, distribute, sublicense, and/or sell
copies of the Software, and to permit persons to whom the Software is
furnished to do so, subject to the following conditions:

The above copyright notice and this permission notice shall be included in all
copies or substantial portions of the Software.

THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR
IMPLIED, INCLUDING BUT NOT LIMITED TO THE WARRANTIES OF MERCHANTABILITY,
FITNESS FOR A PARTICULAR PURPOSE AND NONINFRINGEMENT. IN NO EVENT SHALL THE
AUTHORS OR COPYRIGHT HOLDERS BE LIABLE FOR ANY CLAIM, DAMAGES OR OTHER
LIABILITY, WHETHER IN AN ACTION OF CONTRACT, TORT OR OTHERWISE, ARISING FROM,
OUT OF OR IN CONNECTION WITH THE SOFTWARE OR THE USE OR OTHER DEALINGS IN THE
SOFTWARE.
"""
APACHE_SOURCE = """# Copyright 2021 The Quillfeather Authors. All rights reserved.
#
# Licensed under the Apache License, Version 2.0 (the "License");
# you may not use this file except in compliance with the License.
# You may obtain a copy of the License at
#
#     http://www.apache.org/licenses/LICENSE-2.0
#
# Unless required by applicable law or agreed to in writing, software
# distributed under the License is distributed on an "AS IS" BASIS,
# WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied.
# See the License for the specific language governing permissions and
# limitations under the License.
print(1)
"""


def test_whole_licence_files(spark):
    own = "Quillfeather licence: only people who own a blue hat may run this program."  # made up
    source = "".join(f"# {line}\n" for line in MIT_FILE.splitlines()) + "print(1)\n"
    files = [(1, "LICENSE", MIT_FILE), (2, "a.py", "print(1)"), (3, "b/c.py", APACHE_SOURCE),
             (4, "d/LICENSE", own), (5, "d/e/f.py", "print(1)"), (6, "g/license.py", "print(1)"),
             (None, "g/h.py", source), (7, "d/i.py", source)]
    files += [(10 + i, f"{i}/{name}/COPYING", text) for i, (name, text) in enumerate(license_scan.TEMPLATES)]
    frame = spark.createDataFrame(files, "doc_id long, path string, text string")
    got = {r.path: (r.licence, r.inherited_from) for r in license_scan.scan_licences(frame).collect()}
    assert [got.pop(path) for _, path, _ in files[:8]] == [
        ("MIT", None), ("MIT", "LICENSE"), ("Apache-2.0", None), (None, None), (None, None),
        ("MIT", "LICENSE"), ("MIT", None), ("MIT", None)]
    assert got == {f"{i}/{name}/COPYING": (name, None) for i, (name, _) in enumerate(license_scan.TEMPLATES)}


def test_pipeline_keeps_one_row_of_each_group(spark):
    rng = random.Random(8)
    one, two, three, four = (" ".join(f"w{rng.randrange(5000)}" for _ in range(80)) for _ in range(4))
    rows = [(None, one), (None, two), (None, two + " end"), (7, three), (7, three), (7, four),
            (3, three + " end"), (9, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    got = corpus_pipeline.drop_near_copies(spark, docs, "").collect()
    assert sorted((r.doc_id or 0, (r.text or "").removesuffix(" end")) for r in got) == sorted(
        [(0, one), (0, two), (3, three), (7, four), (9, "")])
