import hashlib
import random
import re

from pyspark.sql import Window
from pyspark.sql import functions as F

from rentscope.llm import merkle


def test_changed_branches_locate_an_edit(spark):
    lines = [f"line {n} has words, and some more." for n in range(40)]
    other = [*lines[:17], "this one is new.", *lines[18:]]
    df = spark.createDataFrame([("\n".join(lines), "\n".join(other))], "a string, b string")
    df = merkle.with_tree(merkle.with_tree(df, "a", "left"), "b", "right")
    row = df.select(merkle.changed_branches(F.col("right"), F.col("left")).alias("x"), merkle.changed_branches(F.col("left"), F.col("left")).alias("y")).first()
    assert row.x == [17] and row.y == []


def test_odd_rows(odd_documents, no_documents):
    before = F.lag("text").over(Window.orderBy("size"))
    versions = odd_documents.withColumn("before", before)
    rows = merkle.compare_texts(versions, "text", "before").collect()
    assert len(rows) == odd_documents.count()
    prints = {}
    for r in rows:
        for text, found in ((r.text, r.tree), (r.before, r.other_tree)):
            assert prints.setdefault(found.root, text or "") == (text or "")
        assert (r.near == 1) == ((r.text or "") == (r.before or ""))
    assert len(prints) == len(set(prints.values()))
    assert merkle.compare_texts(no_documents, "text", "source").count() == 0


def test_likeness_of_half_new_texts(spark):
    rng = random.Random(5)
    words = ["".join(rng.choices("etaoinshrdlu", k=rng.randint(2, 9))) for _ in range(500)]
    made = {
        "words without punctuation": lambda: " ".join(rng.choices(words, k=400)),
        # Frequent characters at about their share in running text.
        "Chinese": lambda: "".join(rng.choices([*map(chr, range(0x4E00, 0x5200)), *"的了是在" * 30], k=1500)),
        "code": lambda: "".join(rng.choices("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789", k=2000)),
    }
    rows = []
    for name, text in made.items():
        one, other = text(), text()
        rows.append((name, one, one[: len(one) // 2] + other[: len(one) // 2], other))
    df = spark.createDataFrame(rows, "name string, a string, b string, c string")
    for c in "abc":
        df = merkle.with_tree(df, c, f"tree_{c}")
    like = lambda x, y: merkle.likeness(x["root"], merkle.marks(x), y["root"], merkle.marks(y))
    for row in df.select("name", like(F.col("tree_a"), F.col("tree_b")).alias("half"), like(F.col("tree_a"), F.col("tree_c")).alias("other")).collect():
        assert 0.35 < row.half < 0.65 and row.other < 0.2, row


def test_leaves_are_separated_without_a_pattern(spark):
    """The digests are as long as the text, so nothing searches them for more than line ends and blanks."""
    df = merkle.with_tree(spark.createDataFrame([("One, two\n\nthree",), ("\n",), ("",), (None,)], "text string"), "text", "tree")
    assert "regexp_replace" not in df._jdf.queryExecution().analyzed().toString()
    digest = lambda s: hashlib.sha256(s.encode()).hexdigest()[:16]
    assert [r.tree.leaves for r in df.collect()] == [[*map(digest, ["One, ", "two\n", "\n", "three"])], [digest("\n")], [], []]


def test_tree_equals_digests_of_phrases(spark):
    texts = ["", None, "One, two\nthree four.\n\nAnd then they ran", "的确\n" * 3, "a" * 5000]
    df = merkle.with_tree(spark.createDataFrame([(t,) for t in texts], "text string"), "text", "tree")
    short = lambda s, n=16: hashlib.sha256(s.encode()).hexdigest()[:n]
    for text, tree in df.collect():
        phrases = [p for p in re.split(r"(?<=[\n。，、！？；：的了是在和有のはをにQZqz7])|(?<=[.!?;:,|dn] )", text or "") if p]
        assert tree.leaves == [short(p) for p in phrases]
        lines = re.findall(r"[^\n]*\n|[^\n]+", "".join(short(p) + ("\n" if p.endswith("\n") else " ") for p in phrases))
        assert tree.paragraphs == [short(line) for line in lines]
