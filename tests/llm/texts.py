"""Small made-up documents with odd rows, and plain word splitting."""

import random
import re

ODD = ["", None, "   ", "one", "\n\n", "a\x0bb\x0cc\r\n", "É é 日本語 🎉", "word " * 3000, "x" * 20000, "the same line\nthe same line"]


def words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def copies(seed=1, groups=10, each=12, change=0.03):
    """Groups of texts that differ from their neighbours in few words, and the odd ones twice."""
    rng = random.Random(seed)
    vocabulary = [f"w{i}" for i in range(300)]
    texts = []
    for _ in range(groups):
        base = [rng.choice(vocabulary) for _ in range(rng.choice([3, 9, 40, 90]))]
        for _ in range(each):
            base = [rng.choice(vocabulary) if rng.random() < change else w for w in base]
            texts.append(" ".join(base[:len(base) // 2]) + "\n" + " ".join(base[len(base) // 2:]))
    texts += ODD + ODD
    rng.shuffle(texts)
    return list(enumerate(texts))


def frame(spark, rows):
    """Documents as a table, with a column whose name an operator might use."""
    return spark.createDataFrame([(i, t, "en", None if i % 7 == 0 else f"s{i % 5 // 2}", 1) for i, t in rows],
                                 "doc_id long, text string, lang string, source string, size int")
