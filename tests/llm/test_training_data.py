"""Small hand-made rows against brute-force versions of the training-data operators.

All texts, addresses, numbers and chats here are made up for the tests.
"""

from __future__ import annotations

import array
import hashlib
import os
import random
import re

import numpy as np
import pytest
import tiktoken
import xxhash

from velotale.llm import (
    byte_bpe,
    decontamination,
    language,
    line_dedup,
    near_duplicates,
    page_text,
    personal_data,
    repeated_text,
    tool_calls,
    vector_search,
)

TEXTS = "doc_id long, text string, lang string, start int, items string"


def docs(spark, texts, lang="en"):
    """Documents with extra columns whose names the operators use themselves."""
    return spark.createDataFrame([(i, t, lang, i, "x") for i, t in enumerate(texts)], TEXTS)


def rows(df, *columns):
    return {r[0]: tuple(r[1:]) if len(columns) > 2 else r[1] for r in df.select(*columns).collect()}


# Near duplicates


def brute_simhash(text, size=3):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    shingles = [" ".join(words[i : i + size]) for i in range(len(words) - size + 1)] or ([" ".join(words)] if words else [])
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def brute_groups(codes, bits):
    group = {i: i for i in codes}
    changed = True
    while changed:
        changed = False
        for a in codes:
            for b in codes:
                if (codes[a] ^ codes[b]).bit_count() <= bits and group[a] != group[b]:
                    group[a] = group[b] = min(group[a], group[b])
                    changed = True
    return group


@pytest.mark.parametrize("text", [None, "", " \n", "One", "one Two", "a b c\x0bd \x85 É", "x y z " * 50])
def test_simhash_equals_definition(text):
    assert near_duplicates.simhash(text) == brute_simhash(text)


def test_near_duplicates_equal_all_pairs(spark):
    rng = random.Random(1)
    vocabulary = [f"w{i}" for i in range(40)]
    base = [" ".join(rng.choices(vocabulary, k=120)) for _ in range(6)]
    texts = base + [b.replace(b.split()[60], "new", 1) for b in base for _ in range(4)] + base[:3] + [None, "", "  ", "one", "one"]
    table = docs(spark, texts)
    codes = {i: brute_simhash(t) for i, t in enumerate(texts)}
    for bits in (0, 1, 2):
        got = rows(near_duplicates.near_duplicate_groups(table, max_bits=bits), "doc_id", "fingerprint", "component_id")
        want = brute_groups(codes, bits)
        assert got == {i: (f"{codes[i]:016x}", want[i]) for i in codes}
    kept = near_duplicates.drop_near_duplicates(table)
    assert kept.columns == table.columns
    assert {r.doc_id for r in kept.collect()} == set(brute_groups(codes, 2).values())


def test_links_join_fingerprints_two_bits_apart(spark):
    rng = random.Random(4)
    seeds = [rng.getrandbits(64) for _ in range(5)]
    codes = {s ^ (1 << rng.randrange(64)) ^ (1 << rng.randrange(64)) for s in seeds for _ in range(12)} | set(seeds)
    signed = [c - (1 << 64) if c >> 63 else c for c in codes]
    links = near_duplicates._links(spark.createDataFrame([(c,) for c in signed], "fingerprint long"), 2).collect()
    numbered = dict(enumerate(sorted(codes)))
    place = {c: i for i, c in numbered.items()}
    parent = {i: i for i in numbered}

    def root(i):
        while parent[i] != i:
            i = parent[i]
        return i

    for link in links:
        a, b = root(place[link.a % (1 << 64)]), root(place[link.b % (1 << 64)])
        parent[max(a, b)] = min(a, b)
    assert {i: root(i) for i in numbered} == brute_groups(numbered, 2)


# Decontamination


def brute_hits(text, items, size=10):
    def words(t):
        return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), t or ""))

    own, hit, found = words(text), set(), set()
    for item, other in items:
        other = words(other)
        n = min(size, len(other))
        windows = {tuple(other[i : i + n]) for i in range(len(other) - n + 1)} if n else set()
        for i in range(len(own) - n + 1):
            if tuple(own[i : i + n]) in windows:
                hit |= set(range(i, i + n))
                found |= {item} - {None}
    return len(own), sorted(hit), sorted(found)


@pytest.mark.parametrize("block_words", [1_000_000, 12])
def test_passages_equal_brute_force(spark, block_words):
    rng = random.Random(2)
    vocabulary = ["the", "of", "Ä", "a1", "b", "c"]
    items = [(i, " ".join(rng.choices(vocabulary, k=n))) for i, n in enumerate((14, 12, 3, 10))]
    items += [(9, None), (10, ""), (11, items[0][1]), (None, "only here")]
    texts = [", ".join(rng.choices(vocabulary, k=60)).upper() for _ in range(30)]
    texts += [f"x {items[0][1]} y", items[1][1], None, "", "?!", "Only-here."]
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    got = rows(
        decontamination.find_passages(docs(spark, texts), benchmark, block_words=block_words), "doc_id", "n_words", "hit_words", "items"
    )
    assert got == {i: brute_hits(t, items) for i, t in enumerate(texts)}


def test_empty_benchmark_and_empty_documents(spark):
    nothing = spark.createDataFrame([], "item_id long, text string")
    assert rows(decontamination.find_passages(docs(spark, ["a b"]), nothing), "doc_id", "hit_words") == {0: []}
    assert decontamination.drop_contaminated(docs(spark, []), nothing).count() == 0


# Lines


def brute_lines(texts, size=3):
    seen, out = set(), {}
    for i, text in enumerate(texts):
        lines = text.split("\n") if text is not None else []
        covered = set()
        for at in range(len(lines) - size + 1):
            key = tuple(lines[at : at + size])
            covered |= set(range(at, at + size)) if key in seen else set()
            seen.add(key)
        out[i] = (None if text is None else "\n".join(x for n, x in enumerate(lines) if n not in covered), len(lines), len(covered))
    return out


def test_lines_equal_brute_force(spark):
    rng = random.Random(3)
    texts = ["\n".join(rng.choices("abc", k=rng.randint(1, 12))) for _ in range(40)] + [None, "", "a", "x\ny\nz", "x\ny\nz", "q\n" * 500]
    table = docs(spark, texts)
    result = line_dedup.drop_repeated_lines(table)
    assert result.columns == [*table.columns, "n_lines", "n_removed"]
    assert rows(result, "doc_id", "text", "n_lines", "n_removed") == brute_lines(texts)


# Repeated bytes


def brute_bytes(texts, length):
    seen, out = set(), {}
    for i, text in enumerate(texts):
        data = (text or "").encode()
        gone = np.zeros(len(data) + 1, dtype=bool)
        for at in range(len(data) - length + 1):
            if data[at : at + length] in seen:
                gone[at : at + length] = True
            seen.add(data[at : at + length])
        kept = bytes(b for b, g in zip(data, gone) if not g)
        out[i] = (len(data), int(gone.sum()), int((np.diff(gone.astype(int), prepend=0) == 1).sum()), kept)
    return out


@pytest.mark.parametrize("crowd", [repeated_text.CROWD, 3])
def test_repeated_text_equals_brute_force(spark, crowd):
    rng = random.Random(5)

    def noise(n):
        return "".join(rng.choices("abcdeé \n", k=n))

    passage, long = noise(150), noise(900)
    texts = [noise(300), passage, noise(50) + passage[:130] + noise(40), passage[25:] + noise(20), long, long]
    texts += [long[:400] + "X" + long[400:], long[:99], "ab" * 300, "b" + "ab" * 200, "a" * 500, None, "", passage[:60] + passage[-60:]]
    texts += [noise(30) + passage[20:125] + noise(60) + long[100:350] for _ in range(15)]
    texts += [noise(60) + passage[:size] + noise(60) for size in (30, 60, 85, 97) for _ in range(5)]
    got = rows(repeated_text.remove_repeated_text(docs(spark, texts), crowd=crowd), "doc_id", "n_bytes", "n_removed", "n_spans", "kept")
    want = brute_bytes(texts, repeated_text.LENGTH)
    for i in want:
        assert (*got[i][:3], bytes(got[i][3])) == want[i], i


@pytest.mark.parametrize("text", [b"banana", b"a" * 40, b"abracadabra" * 5, bytes(range(9)) * 3, b"x"])
def test_index_matches_equal_direct_comparison(text):
    index = repeated_text.RunLengthIndex(np.frombuffer(text, dtype=np.uint8))
    order = sorted(range(len(text)), key=lambda i: text[i:])
    assert index.order.tolist() == order
    for before, own in zip(order, order[1:]):
        assert index.matches()[own] == len(os.path.commonprefix([text[before:], text[own:]]))


# Tokens


def test_tokens_equal_reference_tokenizer(spark):
    ranks = byte_bpe.read_ranks(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken"))
    reference = tiktoken.Encoding("own", pat_str=byte_bpe.PATTERN, mergeable_ranks=ranks, special_tokens={})
    rng = random.Random(6)
    parts = ["a", "the", " ", "  ", "\n", "\t", "'s", "'ll", "é", "中", "12", "½", "!?", "\x1c", "\x85", "​", "😀", "\r\n", "<|endoftext|>"]
    texts = ["".join(rng.choices(parts, k=rng.randint(0, 15))) for _ in range(1500)] + ["a" * 3000, "ab" * 5000 + " " * 99, None]
    got = rows(byte_bpe.encode_documents(docs(spark, texts), ranks), "doc_id", "token_ids", "decoded")
    for i, text in enumerate(texts):
        assert array.array("I", bytes(got[i][0])).tolist() == reference.encode_ordinary(text or ""), text
        assert bytes(got[i][1]) == (text or "").encode()


# Languages

SAMPLES = {
    "en": "the cat and the dog went over the hill with their friends to look for water and bread",
    "de": "der Hund und die Katze gingen mit ihren Freunden über den Hügel, um Wasser und Brot zu suchen",
    "ru": "кот и собака пошли через холм со своими друзьями искать воду и хлеб",
}


def test_languages_and_spans(spark):
    labelled = [(i, t, lang) for i, (lang, t) in enumerate(SAMPLES.items())] + [(7, None, "en"), (8, "no label", None)]
    model = language.learn(spark.createDataFrame(labelled, "doc_id long, text string, lang string"))
    assert model.languages == ("de", "en", "ru")
    mixed = f"{SAMPLES['en']}. {SAMPLES['de']}. {SAMPLES['de']}"
    texts = [*SAMPLES.values(), mixed, None, "", "12 %% 34", "хлеб"]
    got = {r.doc_id: r for r in language.identify(docs(spark, texts, lang="xx"), model).collect()}
    assert [got[i].lang_pred for i in range(8)] == ["en", "de", "ru", "de", "und", "und", "und", "ru"]
    assert [s.lang for s in got[3].spans] == ["en", "de"]
    assert got[3].spans[1].first_word == len(SAMPLES["en"].split())
    assert all(0 <= r.score <= 1 for r in got.values()) and got[4].score == 0


def test_emoji_are_no_letters(spark):
    labelled = [(0, SAMPLES["en"], "en"), (1, "我们今天去山上看水和树", "zh")]
    model = language.learn(spark.createDataFrame(labelled, "doc_id long, text string, lang string"))
    texts = ["😀😀😀", "🎉 2024 🎉🎉", "👩‍👩‍👧 🇳🇱", "the dog 😀😀😀😀😀😀😀😀😀😀", "𠀀𠀁𠀂"]
    got = {r.doc_id: r for r in language.identify(docs(spark, texts), model).collect()}
    assert [got[i].lang_pred for i in range(5)] == ["und", "und", "und", "en", "zh"]
    assert all(got[i].score == 0 and got[i].spans == [] for i in range(3))


def test_best_path_equals_full_search():
    rng = np.random.default_rng(7)
    for _ in range(200):
        scores = rng.normal(size=(rng.integers(1, 7), 3)) * 3
        paths = np.stack(np.meshgrid(*[range(3)] * len(scores), indexing="ij"), -1).reshape(-1, len(scores))
        totals = scores[np.arange(len(scores)), paths].sum(1) - 2.0 * (np.diff(paths, axis=1) != 0).sum(1)
        got = language.best_path(scores, 2.0)
        assert scores[np.arange(len(scores)), got].sum() - 2.0 * (np.diff(got) != 0).sum() == pytest.approx(totals.max())


def test_no_labels_teach_no_language(spark):
    model = language.learn(docs(spark, ["a b"], lang=None))
    assert rows(language.identify(docs(spark, ["a b"]), model), "doc_id", "lang_pred") == {0: "und"}


# Personal data


def brute_identifiers(text):
    found = [(m.start(), 0, m.end()) for m in re.finditer(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", text)]
    for m in re.finditer(r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", text):
        found += [(m.start(), 1, m.end())] if all(int(p) <= 255 for p in m[0].split(".")) else []
    for m in re.finditer(r"[0-9]([\x20-]?[0-9])+", text):
        digits = re.sub(r"[^0-9]", "", m[0])
        found += [(m.start(), 2, m.end())] if 14 <= len(digits) <= 19 and personal_data.luhn(digits) else []
    for m in re.finditer(r"\+[0-9][\x20().0-9-]+[0-9]", text):
        found += [(m.start(), 3, m.end())] if 10 <= len(re.sub(r"[^0-9]", "", m[0])) <= 15 else []
    return sorted(found)


def test_plain_identifiers_equal_patterns():
    rng = random.Random(8)
    parts = ["a", "@", ".", "1", "2", "-", "+", " ", "b.c", "25", "@x.y", "4", "("]
    for _ in range(20_000):
        text = "".join(rng.choices(parts, k=rng.randint(0, 25)))
        assert personal_data.plain_spans(text) == brute_identifiers(text), text


@pytest.mark.parametrize(
    ("text", "kind", "source"),
    [
        ("mail jоhn@example.com now", "email", "jоhn@example.com"),
        ("john dot doe at example dot com", "email", "john dot doe at example dot com"),
        ("é x [at] y (dot) com!", "email", "x [at] y (dot) com"),
        ("a@b​.com", "email", "a@b​.com"),
        ("call plus four four two zero seven nine four six zero nine five eight now", "phone", "plus four four two zero seven nine four six zero nine five eight"),
        ("card four one one one 1111 1111 1111.", "card", "four one one one 1111 1111 1111"),
        ("host １０.0.0.1", "ip", "１０.0.0.1"),
    ],
)
def test_disguised_identifiers_keep_source_places(text, kind, source):
    _, found = personal_data.find_identifiers(text)
    assert (kind, source) in {(personal_data.KINDS[k], text[a:b]) for a, k, b in found}


@pytest.mark.parametrize(
    ("kind", "source"),
    [
        ("email", "jan@example[dot]org"),
        ("email", "jan@example(.)org"),
        ("email", "jan at example [dot] org"),
        ("email", "jan{aT}example.org"),
        ("email", "jan @ example.org"),
        ("email", "jan at example DOT org"),
        ("ip", "10[.]0[.]0[.]7"),
        ("ip", "10(dot)0(dot)0(dot)7"),
        ("ip", "10.0.0.l"),
        ("phone", "+1 5OO 555 0123"),
        ("phone", "+1 (5OO) OO5 0123"),
        ("phone", "+1 555 555 OOOO"),
        ("card", "4lll 1111 1111 1111"),
        ("card", "4111 llll IIII 1111"),
        ("card", "4111 1111 1111 11ll"),
    ],
)
def test_each_disguise_is_found_alone(kind, source):
    for text in (source, f"See {source}, please."):
        _, found = personal_data.find_identifiers(text)
        assert [(personal_data.KINDS[k], text[a:b]) for a, k, b in found] == [(kind, source)]


def test_next_sentence_is_no_part_of_a_number():
    text = "４111 1111 1111 1111 I said. ４111 1111 1111 1111. Il dit"
    _, found = personal_data.find_identifiers(text)
    assert [text[a:b] for a, _, b in found] == ["４111 1111 1111 1111"] * 2


def test_ordinary_text_has_no_identifiers(spark):
    texts = ["Look at example.com and wait.", "one two three go", "Version 1.2.3", None, "", "café at noon"]
    got = rows(personal_data.find_personal_data(docs(spark, texts)), "doc_id", "plain", "found")
    assert all(value == ([], []) for value in got.values())


# Vectors


def brute_top(vectors, k):
    usable = {i: [int(np.floor(256 * np.float64(x))) for x in v] for i, v in vectors if v and all(x is not None and np.isfinite(x) for x in v)}
    out = set()
    for q in usable:
        if q % 50 == 0:
            scored = sorted((-sum(a * b for a, b in zip(usable[q], v)), i) for i, v in usable.items() if i != q)[:k]
            out |= {(q, rank + 1, i, -score) for rank, (score, i) in enumerate(scored)}
    return out


@pytest.mark.parametrize("block_queries", [1000, 3])
def test_top_k_equals_all_products(spark, block_queries):
    rng = np.random.default_rng(9)
    vectors = [(i, np.float32(rng.normal(size=6) * rng.choice([0.1, 1, 4])).tolist()) for i in range(400)]
    vectors += [(1000 + i, [0.5] * 6) for i in range(150)]
    vectors += [(2000, None), (2050, [None] * 6), (2100, [float("nan")] * 6), (2150, [float("inf")] + [0.0] * 5), (2200, [0.0] * 6)]
    table = vector_search.quantize(spark.createDataFrame(vectors, "vec_id long, embedding array<float>"))
    got = vector_search.top_k(table, table.where("vec_id % 50 = 0"), 5, block_queries)
    assert {tuple(r) for r in got.collect()} == brute_top(vectors, 5)


def test_top_k_of_few_and_no_vectors(spark):
    table = vector_search.quantize(spark.createDataFrame([(0, [1.0]), (3, [2.0])], "vec_id long, embedding array<float>"))
    assert [tuple(r) for r in vector_search.top_k(table, table.where("vec_id = 0")).collect()] == [(0, 1, 3, 256 * 512)]
    assert vector_search.top_k(table, table.where("false")).count() == 0


# Pages


def test_page_text_without_surroundings(spark):
    page = (
        "<html><head><title>T</title><style>p{}</style></head><body><nav><ul><li>Home<li>More</ul></nav>"
        "<div class='cookie-notice'><p>We use cookies</p></div><article><h1>Title {n}</h1><p>First\n &amp; <b>bold<br>text<p>Second"
        "<script>var t='</p>';</script><div id=comments><p>Nice!</p></div></article><aside>Side</aside><footer>&copy; us</footer>"
    )
    plain = "<body><div class='top-menu'><a href='/'>Menu</a></div><div><p>A long paragraph of the text.</p><p>And one more.</p></div>"
    pages = [(i, "http://a.example/x", page.replace("{n}", str(i)), "h") for i in range(3)]
    pages += [(3, "https://b.example", plain, "h"), (4, None, None, None), (5, "nonsense", "", ""), (6, "http://a.example/y", "<p>No article", "h")]
    got = rows(page_text.extract_main_text(spark.createDataFrame(pages, "page_id long, url string, html string, host string")), "page_id", "text")
    assert [got[i] for i in range(3)] == [f"Title {i}\nFirst & bold text\nSecond" for i in range(3)]
    assert got[3] == "A long paragraph of the text.\nAnd one more."
    assert (got[4], got[5], got[6]) == ("", "", "No article")


def test_rare_articles_among_many_listings(spark):
    # More kinds of listing pages than articles, each kind seen twice.
    kinds = [[tag for bit, tag in enumerate(("h2", "ul", "ol", "table", "pre", "dl", "h3")) if n >> bit & 1] for n in range(128)]
    listings = ["<div><p>Teaser</p></div>" + "".join(f"<{tag}>x</{tag}>" for tag in kind) for kind in kinds] * 2
    article = "<div><p>Teaser</p></div><article><h1>Title</h1><p>Text</p></article>"
    pages = [(i, "http://a.example/", html) for i, html in enumerate([*listings, article])]
    got = rows(page_text.extract_main_text(spark.createDataFrame(pages, "page_id long, url string, html string")), "page_id", "text")
    assert got[len(listings)] == "Title\nText"
    assert got[0] == "Teaser" and len(got) == len(pages)


def test_unseen_article_is_labelled():
    wrapper = page_text.learn_wrapper([page_text.read_page("<div><p>Teaser</p></div>")])
    page = page_text.read_page("<div><p>Teaser</p></div><article><p>Text</p></article>")
    assert list(page_text.main_blocks(wrapper, page)) == ["Text"]


def own_text(html):
    page = page_text.read_page(html)
    return "|".join(page_text.main_blocks(page_text.learn_wrapper([page]), page))


@pytest.mark.parametrize(
    "start",
    [
        "<html><head><title>T</title><body>",
        "<head><meta charset=utf-8><style>p{}</style>",
        "<head><title>T</title></head><body><noscript>",
        "<head><script>var a='<article>';</script></head><body><svg>",
    ],
)
def test_missing_end_tags_hide_no_article(start):
    assert own_text(f"{start}<article><h1>A</h1><p>B</p></article>") == "A|B"


@pytest.mark.parametrize(
    ("html", "text"),
    [
        ("<div><h1>Title</h1><div><p>A</p><p>B</p></div></div>", "Title|A|B"),
        ("<div><section><p>A</p></section><figure><figcaption>B</figcaption></figure><section><p>Long text</p></section></div>", "A|B|Long text"),
        ("<body><header><h1>Site</h1></header><div><header><h1>Title</h1></header><p>A</p></div><footer>F</footer>", "Title|A"),
        ("<body><article></article><div id=menu>M</div><div><p>A</p></div>", "A"),
    ],
)
def test_pages_without_article_element_keep_all_text(html, text):
    assert own_text(html) == text


def test_wrapper_has_optional_and_repeated_groups():
    pages = ["<article><h1>A</h1><p>x</p><p>y</p></article>", "<article><h1>B</h1><h2>C</h2><p>z</p></article>"]
    wrapper = page_text.learn_wrapper([page_text.read_page(p) for p in pages])
    assert wrapper.expression() == "<page><article><h1>#</h1>(<h2>#</h2>)?(<p>#</p>)+</article></page>"


# Tool calls


def test_tool_calls_linked_ordered_and_checked(spark):
    calls = [
        (1, "a", "search", '{ "query": "x", "limit": 2 }', None),
        (1, "b", "search", '{"limit":"two"}', ["a", "gone", None]),
        (1, "c", "search", "{broken", ["b"]),
        (1, "c", "search", "{broken", ["b"]),
        (1, "d", "paint", "[]", ["e"]),
        (1, "e", "search", '{"query":null,"more":{"b":1,"a":[true]}}', ["d"]),
        (2, "a", None, None, []),
        (None, "a", "search", "{}", None),
    ]
    results = [(1, "a", 'said "hi"\n'), (1, "b", None), (1, "a", "said again"), (9, "z", "no call")]
    tools = [("search", [("query", "string", True), ("limit", "integer", False)])]
    got = tool_calls.link_tool_calls(
        spark.createDataFrame(calls, "conv_id long, call_id string, name string, arguments string, needs array<string>"),
        spark.createDataFrame(results, "conv_id long, call_id string, content string"),
        spark.createDataFrame(tools, "name string, parameters array<struct<name:string,type:string,required:boolean>>"),
    )
    found = {(r.conv_id, r.call_id): r for r in got.collect()}
    assert {k: r.step for k, r in found.items()} == {(1, "a"): 0, (1, "b"): 1, (1, "c"): 2, (1, "d"): None, (1, "e"): None, (2, "a"): 0}
    assert found[1, "a"].message == '{"arguments":{"limit":2,"query":"x"},"id":"a","name":"search","result":"said \\"hi\\"\\n"}'
    assert found[1, "b"].errors == ["limit is not integer", "missing query"] and found[1, "b"].answered
    assert found[1, "c"].errors == ["arguments are no JSON object"] and not found[1, "c"].answered
    assert found[1, "d"].errors == ["unknown tool"]
    assert found[1, "e"].errors == ["missing query", "unknown more"]
    assert '"arguments":{"more":{"a":[true],"b":1},"query":null}' in found[1, "e"].message
    assert found[2, "a"].message == '{"arguments":null,"id":"a","name":null,"result":null}'


def test_digest_of_nothing_is_that_of_empty_text(spark):
    from pyspark.sql import functions as F

    empty = spark.range(1).select(F.sha2(F.array_join(F.array().cast("array<string>"), ","), 256)).first()[0]
    assert empty == hashlib.sha256(b"").hexdigest()
