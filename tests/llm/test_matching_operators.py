"""Duplicate detection, page text and vector search, odd rows included."""

import numpy as np
from riskline.llm import exact_search, graph_search, near_dedup, page_text
from riskline.llm.components import connected_groups

WORDS = [f"word{i}" for i in range(900)]


def prose(seed, size=80):
    return np.random.default_rng(seed).choice(WORDS, size).tolist()


def test_connected_groups(spark):
    links = [(1, 2), (2, 3), (9, 3), (5, 6), (7, 7), *((i, i + 1) for i in range(20, 60))]
    found = {r["node"]: r["root"] for r in connected_groups(spark.createDataFrame(links, "a long, b long")).collect()}
    assert found == {1: 1, 2: 1, 3: 1, 9: 1, 5: 5, 6: 5, **dict.fromkeys(range(20, 61), 20)}
    assert connected_groups(spark.createDataFrame([], "a long, b long")).count() == 0


def test_near_copies_share_a_class(spark):
    base, other = prose(1), prose(2)
    near = [*base[:40], "changed", *base[41:]]
    rows = [(5, " ".join(base)), (3, " ".join(near)), (8, " ".join(base).upper()), (9, " ".join(other)), (10, "two words"), (11, "two words"), (12, ""), (13, None), (5, " ".join(base)),
            *((100 + i, " ".join([*base[:-1], f"end{i}"])) for i in range(40))]
    docs = spark.createDataFrame([(*r, "clash") for r in rows], "doc_id long, text string, node string")
    found = {r["doc_id"]: r["class_id"] for r in near_dedup.near_groups(docs).collect()}
    assert found == {5: 3, 3: 3, 8: 3, 9: 9, 10: 10, 11: 10, 12: 12, 13: 13, **dict.fromkeys(range(100, 140), 3)}
    assert near_dedup.near_groups(docs.limit(0)).count() == 0


def edited(words, edits, seed):
    words = list(words)
    for i, place in enumerate(np.random.default_rng(seed).choice(len(words), edits, replace=False)):
        words[place] = f"edit{seed}x{i}"
    return " ".join(words)


def test_edited_copies_are_found_through_their_original(spark):
    """The copies are like their original, but not like each other."""
    base = prose(5, 300)
    docs = spark.createDataFrame([(0, " ".join(base)), *((i, edited(base, 5, i)) for i in range(1, 121)), (500, " ".join(prose(6, 300)))], "doc_id long, text string")
    expected = {**dict.fromkeys(range(121), 0), 500: 500}
    assert {r["doc_id"]: r["class_id"] for r in near_dedup.near_groups(docs).collect()} == expected


def test_joining_links_equal_brute_force():
    bases = [prose(seed, 120) for seed in range(6)]
    texts = [edited(bases[i % 6], i % 4, i).encode() for i in range(90)]
    rare = np.ones(near_dedup.COUNTERS, np.float32)
    pairs = [(i, j) for i in range(90) for j in range(i)]
    alike = near_dedup.similarity([(texts[i], texts[j]) for i, j in pairs], rare) >= 0.8

    def groups(links):
        root = list(range(90))
        for a, b in links:
            root = [root[a] if x == root[b] else x for x in root]
        return {frozenset(i for i in range(90) if root[i] == x) for x in root}

    found = near_dedup.joining_links(texts, np.arange(90), rare, 0.8)
    assert groups(found) == groups(p for p, near in zip(pairs, alike, strict=True) if near)
    assert len(found) < 90


def edits(left, others):
    """Edit distance of a text to each of the others, by the plain table."""
    codes = np.zeros((len(others), max(map(len, others))), int)
    for i, text in enumerate(others):
        codes[i, :len(text)] = [ord(c) for c in text]
    steps = np.arange(codes.shape[1] + 1)
    row = np.tile(steps, (len(others), 1))
    for i, c in enumerate(left, 1):
        best = np.minimum(row[:, 1:] + 1, row[:, :-1] + (codes != ord(c)))
        row = np.minimum.accumulate(np.insert(best, 0, i, axis=1) - steps, axis=1) + steps
    return row[np.arange(len(others)), [len(x) for x in others]]


def like(left, others):
    return edits(left, others) <= 0.1 * np.array([max(len(left), len(x)) for x in others])


def test_main_text_of_marked_and_unmarked_pages(spark):
    marked = ('<head><title>t</title></head><nav>Home</nav><div class="cookie-notice">We use cookies</div><article><header><h1>A &amp;  B</h1></header><p>one<br>two<p>three <b>four</b>'
              '<aside>see also</aside><script>var x="</p>"</script></article><section id="comments"><p>nice</p></section><footer>&copy; x</footer>')
    bare = "<div>Welcome to the best site ever</div><div>{}</div><div>All rights reserved by us here</div>"
    rows = [(1, "http://a.example/1", marked), (2, "http://b.example/1", bare.format("first story of the day")), (3, "http://b.example/2", bare.format("quite another tale was told")),
            (4, None, None), (5, "http://b.example/3", "")]
    found = {r["page_id"]: r["text"] for r in page_text.extract_main_text(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    assert found == {1: "A & B\none two\nthree four", 2: "first story of the day", 3: "quite another tale was told", 4: "", 5: ""}


def vectors(spark):
    random = np.random.default_rng(3)
    rows = [(i, random.normal(size=24).tolist()) for i in range(600)]
    rows += [(700, rows[0][1]), (701, rows[0][1]), (800, None), (801, [float("nan")] * 24), (802, [None] * 24), (803, [0.0] * 24), (None, rows[0][1])]
    return spark.createDataFrame(rows, "vec_id long, embedding array<double>"), {k: np.array(v) for k, v in rows if k is not None and k < 800}


def nearest(known, query, score):
    return sorted(((-score(known[query], v), k) for k, v in known.items() if k != query))[:5]


def test_notices_on_few_pages_of_a_large_host_go(spark, monkeypatch):
    # Pages and notice are made up for the test. Each part of the host holds about four pages.
    monkeypatch.setattr(page_text, "PAGES", 4)
    notice = "<div>Our offices stay closed on the first Monday in May</div>"
    own = [" ".join(f"w{i}x{j}" for j in range(9)) for i in range(40)]
    rows = [(i, f"http://large.example/{i}", f"<body><div>{text}</div>{notice if i % 13 == 0 else ''}</body>") for i, text in enumerate(own)]
    found = page_text.extract_main_text(spark.createDataFrame(rows, "page_id long, url string, html string"))
    assert {r["page_id"]: r["text"] for r in found.collect()} == dict(enumerate(own))


def test_exact_search_equals_brute_force(spark):
    df, known = vectors(spark)
    found = exact_search.search_products(df.where("vec_id % 50 = 0"), df).collect()
    known[803] = np.zeros(24)
    for query in (k for k in known if k % 50 == 0):
        assert [r["vec_id"] for r in sorted((r for r in found if r["query_id"] == query), key=lambda r: r["rank"])] == [k for _, k in nearest(known, query, np.dot)]


def test_graph_search_finds_nine_in_ten(spark):
    df, known = vectors(spark)
    found = graph_search.search_index(graph_search.build_index(df), df.where("vec_id % 50 = 0")).collect()
    queries = [k for k in known if k % 50 == 0]
    hits = sum(len({r["vec_id"] for r in found if r["query_id"] == q} & {k for _, k in nearest(known, q, lambda a, b: a @ b / np.linalg.norm(a) / np.linalg.norm(b))}) for q in queries)
    assert hits >= 0.9 * 5 * len(queries)
    assert {r["query_id"] for r in found} == set(queries)
