"""Corpus operators against brute-force versions, on a real sample and on odd rows.

Texts, addresses, card and phone numbers below are made up for the tests.
"""

from __future__ import annotations

import random
import re
import zlib
from collections import Counter, defaultdict
from itertools import groupby

import numpy as np
import pytest

from dunning.llm import near_dedup, sequences
from dunning.llm.decontamination import score_contamination
from dunning.llm.exact_dedup import build_filter, duplicate_groups, read_filter
from dunning.llm.near_dedup import near_duplicates
from dunning.llm.passage_dedup import FMIndex, matching_statistics, remove_repeated_passages
from dunning.llm.personal_data import find_personal_data
from dunning.llm.sharding import shard_documents
from dunning.llm.source_mixing import mix_sources, source_targets
from dunning.llm.suffix_dedup import remove_repeated_strings, repeats_by_suffix_array
from dunning.llm.toxicity import TermAutomaton, learn_toxicity
from dunning.llm.url_filter import judge_urls
from tests.llm import brute

#: Extra columns carry names that the operators use themselves.
SCHEMA = "doc_id long, text string, source string, lang string, size long, n long, key string, shard int, bundle long"


def _rows() -> list[tuple[int, str | None]]:
    rng = random.Random(7)
    vocabulary = ["".join(rng.choices("abcdefgé", k=rng.randint(2, 7))) for _ in range(400)]
    prose = lambda n: " ".join(rng.choices(vocabulary, k=n))
    passage, base = prose(30), prose(120).split()
    texts = [None, "", "  \n\t", "one", "One", "one two three", prose(5), "x" * 700, "buy now " * 90, "é" * 130, passage]
    texts += [f"{prose(20)} {passage}\n{prose(15)}" for _ in range(8)]
    texts += [" ".join(base[:k] + ["edit"] + base[k + 1:]) for k in range(0, 120, 9)] * 2
    texts += [" ".join(base).replace(" ", "\n"), " ".join(base), prose(20_000), *[prose(rng.randint(1, 200)) for _ in range(40)]]
    return list(enumerate(texts))


@pytest.fixture(scope="module")
def small():
    return _rows()


@pytest.fixture(scope="module")
def docs(spark, small):
    rows = [(i, t, f"s{i % 3}" if i % 11 else None, "en" if i % 2 else None, 1, 1, "k", 1, 1) for i, t in small]
    return spark.createDataFrame(rows, SCHEMA).repartition(4).cache()


def by_id(df, *columns):
    return {r.doc_id: tuple(r[c] for c in columns) for r in df.collect()}


def test_exact_groups(docs, small):
    assert by_id(duplicate_groups(docs), "keep_id", "group_size", "kept", "text_sha256") == brute.exact_groups(small)


@pytest.mark.parametrize("n, bits", [(1, 4), (2, 4), (3_000, 4), (3_000, 9)])
def test_quotient_filter_counts(n, bits):
    """Fingerprints at both ends of the range, neighbours, and one that is a third of all."""
    rng = np.random.default_rng(n)
    prints = np.concatenate([rng.integers(-2**63, 2**63, n), np.repeat(rng.integers(0, 9, 5), n // 9), [-1, -1, 0, -2**63, 2**63 - 1], np.full(n // 2, 77)])
    counted = {}
    for row in build_filter(prints, bits).itertuples():
        values, counts = read_filter(row, bits)
        assert (np.diff(values.astype(object)) > 0).all() and len(row.remainders) < 8 * row.slots + 1
        counted |= dict(zip(values.view(np.int64).tolist(), counts.tolist(), strict=True))
    assert counted == Counter(prints.tolist())


def test_near_duplicates(docs, small):
    assert by_id(near_duplicates(docs), "n_shingles", "component_id") == brute.near_components(small)


def test_large_groups_of_near_copies(spark, monkeypatch):
    """Variants of one template, and a chain whose ends have nothing in common, in small slices."""
    rng = random.Random(11)
    prose = lambda n: ["".join(rng.choices("abcdefgh", k=6)) for _ in range(n)]
    base, long = prose(100), prose(400)
    texts = [" ".join(base[:k % 100] + prose(1) + base[k % 100 + 1:]) for k in range(400)]
    texts += [" ".join(long[4 * k:4 * k + 100]) for k in range(70)]
    rows, sent = list(enumerate(texts)), []
    compare = near_dedup.similar_links
    monkeypatch.setattr(near_dedup, "similar_links", lambda members: sent.append(members.count()) or compare(members))
    for name, value in {"BLOCK": 20, "POSTED_BLOCK": 40, "REPRESENTATIVES": 4}.items():
        monkeypatch.setattr(near_dedup, name, value, raising=False)
    found = near_duplicates(spark.createDataFrame(rows, "doc_id long, text string"))
    assert by_id(found, "n_shingles", "component_id") == brute.near_components(rows)
    assert sum(sent) < 4 * len(rows)


@pytest.mark.parametrize("operator, units, width, join", [
    (remove_repeated_passages, lambda t: brute.WORD.findall(t or ""), 20, " ".join),
    (remove_repeated_strings, lambda t: (t or "").encode(), 100, bytes)])
def test_repeats_removed(docs, small, operator, units, width, join):
    texts, want = dict(small), {}
    for i, gone in brute.repeated_windows(small, units, width).items():
        kept = join([u for u, g in zip(units(texts[i]), gone, strict=True) if not g])
        runs = sum(g for g, _ in groupby(gone))
        want[i] = (len(gone), sum(gone), runs, brute.sha(kept))
    got = {r.doc_id: (r.n_units, r.n_removed, r.n_spans, brute.sha(bytes(r.kept))) for r in operator(docs).collect()}
    assert got == want


def test_contamination(spark, docs, small):
    texts = dict(small)
    items = [(1, texts[10].upper()), (2, "one two, THREE"), (3, "edit"), (4, None), (5, "?!"), (5, " ".join(texts[12].split()[3:16])),
             (None, "one")]
    bench = spark.createDataFrame(items, "item_id long, text string")
    want = brute.contamination(small, [(i, t) for i, t in items if i is not None])
    got = by_id(score_contamination(docs, bench.where("item_id is not null")), "n_words", "n_hit", "n_items", "items", "contaminated")
    assert got == want
    assert by_id(score_contamination(docs, bench.where("item_id = 4")), "n_hit", "contaminated")[10] == (0, False)


def test_personal_data(spark):
    texts = [
        None, "", "a@b.co_m@x.yz a..b@c-d.e.f @x.y", "1.2.3.4.5.6.7.8 256.1.1.1 0001.02.3.004", "4111 1111-1111 1111 x 4111111111111112",
        "12  4111111111111111", "4111111111111111 4111111111111111", "+49 (0) 30 123456-78 +1 2 +123456789012345678", "é𝄞 me@here.org",
        "x" * 6_000, "1" * 6_000, "a." * 3_000 + "@", "a@b" + ".c" * 9_000, "IBAN GB82 WEST 1234 5698 7654 32; GB83 WEST 1234 5698 7654 32",
        "passport 123-45-6789", "part 123-45-6789"]
    df = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = {r.doc_id: r for r in find_personal_data(df).collect()}
    for i, text in enumerate(texts):
        r = found[i]
        assert (r.n_email, r.n_ip, r.n_card, r.n_phone, r.base_spans) == brute.personal_data(text), text[:60]
    assert [s.split(":")[0] for s in found[13].spans.split(",")] == ["iban"]
    assert (found[14].spans, found[15].spans) == ("identity:9:20", "")


def test_identity_numbers_take_context_from_both_sides(spark):
    """Made-up numbers: a context word counts within 40 characters, across other numbers."""
    number = "123-45-6789"
    texts = {
        f"SSN {number}, 987-65-4321": ["4:15", "17:28"], f"{number} (SSN)": ["0:11"], f"{number}, {number}\nssn": ["0:11", "13:24"],
        f"ssn{'𝄞' * 37}{number}{'é' * 40}ssn": ["40:51"], f"ssn{'.' * 38}{number}": [], f"{number}{'.' * 37}ssn": ["0:11"],
        f"{number}{'.' * 38}ssn": [], f"ssn {' '.join([number] * 5)}": ["4:15", "16:27", "28:39", "40:51"]}
    df = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = [r.spans for r in find_personal_data(df).orderBy("doc_id").collect()]
    assert found == [",".join(f"identity:{place}" for place in places) for places in texts.values()]


def test_words_beside_an_account_number_decide(spark):
    """A made-up account number, alone and beside words for and against it."""
    number = "GB82 WEST 1234 5698 7654 32"
    texts = {number: 1, f"serial {number}.": 0, f"serial {number}. Bank": 1, number.replace("82", "83"): 0}
    df = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    assert [r.spans.count("iban") for r in find_personal_data(df).orderBy("doc_id").collect()] == list(texts.values())


def test_many_matches_in_one_text(spark):
    """Places and context are right across the blocks in which matches are worked through."""
    mails = " é ".join(f"a{i}@b.cd" for i in range(3_000))
    numbers = " ".join(["123-45-6789"] * 255 + ["ssn"] + ["123-45-6789"] * 300)
    found = find_personal_data(spark.createDataFrame([(1, mails), (2, numbers)], "doc_id long, text string")).orderBy("doc_id").collect()
    assert (found[0].n_email, 0, 0, 0, found[0].base_spans) == brute.personal_data(mails)
    at = numbers.index("ssn")
    assert found[1].spans.split(",") == [
        f"identity:{m.start()}:{m.end()}" for m in re.finditer(r"\d{3}-\d\d-\d{4}", numbers) if at - 37 <= m.end() <= at or at + 3 <= m.start() <= at + 40]


def test_shards_hold_equal_bytes(docs, small):
    rows = shard_documents(docs.where("doc_id <> 47"), shards=5).collect()
    assert {r.doc_id: (r.size, r.text_crc32) for r in rows} == {
        i: (len((t or "").encode()) + 1, zlib.crc32((t or "").encode())) for i, t in small if i != 47}
    slots = {s: sorted(r.slot for r in rows if r["shard"] == s) for s in range(5)}
    assert all(own == list(range(len(own))) for own in slots.values())
    bytes_ = [sum(r["size"] for r in rows if r["shard"] == s) for s in range(5)]
    assert max(bytes_) - min(bytes_) <= 3 * max(r["size"] for r in rows)


def test_copies_from_several_sources_share_a_shard(spark):
    """Twenty texts have three copies each; one text fills a third of the table."""
    rng = random.Random(5)
    texts = [" ".join(rng.choices(["tree", "house", "river", "stone"], k=40)) for _ in range(400)]
    texts += texts[:20] * 2 + ["the same line in many documents " * 7] * 220
    rows = [(i, t, f"s{i % 7}", f"l{i % 3}") for i, t in enumerate(texts)]
    placed = shard_documents(spark.createDataFrame(rows, "doc_id long, text string, source string, lang string"), shards=4).collect()
    shard = {r.doc_id: r["shard"] for r in placed}
    assert all(len({shard[i], shard[400 + i], shard[420 + i]}) == 1 for i in range(20))
    bytes_ = [sum(r["size"] for r in placed if r["shard"] == s) for s in range(4)]
    assert max(bytes_) < 1.1 * min(bytes_)


def test_mix_reaches_targets(docs):
    rows = mix_sources(docs).collect()
    assert all(r.taken in (0, r["size"], 2 * r["size"]) for r in rows)
    for source in {r.source for r in rows}:
        own = [r for r in rows if r.source == source]
        assert abs(sum(r.taken for r in own) - own[0].target) <= 5 + max(r["size"] for r in own) / 2
    assert sorted(map(tuple, rows), key=str) == sorted(map(tuple, mix_sources(docs.repartition(7)).collect()), key=str)


def test_targets_reshare_what_small_sources_cannot_give():
    targets = source_targets({"b": 100, "a": 10, None: 100})
    assert targets == {"a": 20.0, "b": pytest.approx(295 * 2 / 3), None: pytest.approx(295 / 3)}


def test_url_verdicts(spark):
    urls = {None: ("", "", None, "allow"), "no scheme": ("", "", None, "allow"),
            "HTTP://A.Example.NET/en/x?y": ("a.example.net", "/en/x", "example.net/en/", "allow"),
            "http://badexample.net/en/": ("badexample.net", "/en/", "net/", "block"), "x://net": ("net", "", None, "allow"),
            "http://a.io/xxx": ("a.io", "/xxx", None, "block"), "http://a.io/axxx": ("a.io", "/axxx", None, "allow"),
            "http://a.io/bet-win": ("a.io", "/bet-win", None, "block"), "http://a.io/bet-bet": ("a.io", "/bet-bet", None, "allow")}
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")
    assert [tuple(r)[1:5] for r in judge_urls(pages).orderBy("page_id").collect()] == list(urls.values())


def test_term_automaton_catches_one_edit():
    automaton = TermAutomaton(["idiot ", "lowei", "cow "])
    for word, edits in {"idiot": 0, "idiots": 1, "id1ot": 1, "idot": 1, "idioot": 1, "xdiot": None, "idea": None, "loweichen": 0,
                        "lovei": 1, "cow": 0, "cot": None, "": None}.items():
        assert automaton.match(word) == edits, word


def test_toxicity_learns_terms(spark):
    rng = random.Random(3)
    plain = [" ".join(rng.choices(["tree", "house", "river", "stone", "cloud"], k=12)) for _ in range(200)]
    rows = [(i, f"{t} you miserable grumbler" if i % 4 == 0 else t) for i, t in enumerate(plain)]
    docs = spark.createDataFrame([*rows, (900, None), (901, ""), (902, "you miserble grumbler")], "doc_id long, text string")
    labels = spark.createDataFrame([(i, int(i % 4 == 0)) for i in range(200)], "doc_id long, toxic int")
    model = learn_toxicity(docs, labels)
    scores = {r.doc_id: r.score for r in docs.select("doc_id", model.score(docs.text).alias("score")).collect()}
    assert all((scores[i] >= 0.5) == (i % 4 == 0) for i in range(200))
    assert scores[900] == scores[901] < 0.5 <= scores[902]
    assert learn_toxicity(docs, labels.where("toxic = 0")).terms == []


def test_fm_index_counts_occurrences():
    text = np.array([3, 1, 2, 3, 1, 0, 1, 2, 0, 3, 1, 2, 3, 0])
    index = FMIndex(text)
    low, high = np.array([0]), np.array([len(text)])
    for symbol in (2, 1, 3):
        low, high = index.extend(np.array([symbol]), low, high)
    assert sorted(index.order[low[0]:high[0]]) == [0, 9]


def _passages(seed: int, width: int) -> tuple[list[list[int]], tuple[np.ndarray, ...]]:
    """Made-up passages over few symbols, and what the indexes take of them."""
    rng = random.Random(seed)
    stock = [rng.choices(range(1, 4), k=width + 30) for _ in range(4)]
    passages = [[7] * (width + 12)]
    for _ in range(25):
        part, edge = rng.choice(stock), rng.randint(0, 20)
        passages.append(rng.choices(range(1, 4), k=rng.randint(0, 9)) + part[edge:edge + width + rng.randint(0, 12)])
    passages = [p for p in passages if len(p) >= width]
    sizes = np.array([len(p) for p in passages])
    return passages, (sequences.mix(np.concatenate(passages).astype(np.uint64)), np.cumsum(sizes) - sizes, sizes - width + 1)


@pytest.mark.parametrize("seed", range(4))
def test_maximal_repeats_hold_all_occurrences(seed):
    """Every string of 100 symbols and more that can be extended neither way has a group."""
    passages, (hashes, begins, windows) = _passages(seed, 100)
    places, follows, precedes = defaultdict(list), defaultdict(set), defaultdict(set)
    offset = 0
    for number, p in enumerate(passages):
        for a in range(len(p) - 99):
            for b in range(a + 100, len(p) + 1):
                string = tuple(p[a:b])
                places[string].append(offset + a)
                follows[string].add(p[b] if b < len(p) else ("end", number))
                precedes[string].add(p[a - 1] if a else ("start", number))
        offset += len(p) - 99
    want = {(places[s][0], len(s) - 99): set(places[s][1:]) for s in places if len(follows[s]) > 1 and len(precedes[s]) > 1}
    got = defaultdict(set)
    for place, length, first in zip(*repeats_by_suffix_array(hashes, begins, windows), strict=True):
        got[int(first), int(length)].add(int(place))
    assert want and got.keys() == want.keys()
    inside = lambda place, length: {q for (f, n), others in want.items() if n >= length for p in (f, *others)
                                    for q in range(p, p + n - length + 1)}
    for (first, length), others in got.items():
        assert others <= want[first, length]
        # The rest are named with a longer repeat.
        longer = inside(first, length + 1) | {p + 1 for p in inside(first, length + 1)}
        assert want[first, length] - others <= longer


@pytest.mark.parametrize("seed", range(4))
def test_matching_statistics(seed):
    passages, _ = _passages(seed, 6)
    text = np.array([s for p in passages for s in (*p, 0)])
    ends = np.flatnonzero(text)
    length, first = matching_statistics(FMIndex(text), text, ends)
    joined = bytes(text.tolist())
    for end, n, place in zip(ends.tolist(), length.tolist(), first.tolist(), strict=True):
        reach = end - joined.rfind(0, 0, end)
        best = max((k for k in range(1, reach + 1) if joined.find(joined[end - k + 1:end + 1]) < end - k + 1), default=0)
        assert n == min(best, 64)
        assert not n or joined.find(joined[end - n + 1:end + 1]) == place


def test_empty_tables_give_empty_results(spark, docs):
    none = docs.limit(0)
    for operator in (duplicate_groups, near_duplicates, remove_repeated_passages, remove_repeated_strings, find_personal_data,
                     shard_documents, mix_sources):
        assert operator(none).count() == 0, operator.__name__


def test_rows_without_or_with_repeated_ids(spark):
    """Made-up rows: the same document twice, and two rows without an id."""
    text = "some words that are repeated often enough to be a window of more than twenty words " * 3
    docs = spark.createDataFrame([(1, text), (1, text), (None, text), (None, None), (2, text)], "doc_id long, text string")
    docs = docs.selectExpr("*", "'a' as source", "'en' as lang")
    for operator in (duplicate_groups, near_duplicates, remove_repeated_passages, remove_repeated_strings, find_personal_data,
                     shard_documents, mix_sources):
        assert operator(docs).count() == 5, operator.__name__
