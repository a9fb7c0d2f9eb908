"""Small corpora of invented words for the tests, with copies and odd rows."""

import random

COLUMNS = "doc_id long, text string"


def invented(seed=7, documents=60, words=400):
    """(doc_id, text): random texts, near and exact copies, shared passages, null, empty and repeated rows."""
    pick = random.Random(seed)
    vocabulary = ["".join(pick.choices("abdeiklmnorstu", k=pick.randint(1, 9))) for _ in range(words)]

    def text(n):
        return "".join(w + pick.choice([" ", " ", " ", " ", ", ", ".\n"]) for w in pick.choices(vocabulary, k=n))

    passage = text(45).replace("\n", " ")
    rows = [(i, text(pick.choice([3, 20, 80, 200]))) for i in range(documents)]
    for i in range(documents, documents + 20):
        source = rows[pick.randrange(documents)][1]
        parts = source.split(" ")
        parts[pick.randrange(len(parts))] = "changed"
        rows.append((i, pick.choice([source, " ".join(parts), text(30) + passage + " " + text(30)])))
    return [*rows, (900, None), (901, ""), (902, " \n\t"), (903, "one"), (904, "word " * 3000), rows[3]]
