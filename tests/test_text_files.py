"""Plain text files of points and of stream items against a plain reading of the same bytes."""

from __future__ import annotations

import os
import re
import tempfile
from sparkmine.streaming.bare_lines import BareLineIngest, ingest_bare_item_lines

# Lines made up for the test, with every line end and some that are no points.
LINES = ["1,2\n", "\n", " 3.5 ,\t-4e1,x\r\n", "x,y\r", "5\n", "6,7\r\n", "nan,1\n", "8,9\r", "٣,1\n", "10,11,"]


def _lines(text: str) -> list[str]:
    found = re.split(r"\r\n|\r|\n", text)
    return found[:-1] if found[-1] == "" else found


def test_bare_lines_keep_their_numbers_across_restarts(spark):
    folder, root = tempfile.mkdtemp(prefix="item-lines-"), tempfile.mkdtemp(prefix="item-state-")
    feed = {7: [str(i * 3) if i % 7 else "junk" for i in range(300)], -8: ["+5", " 6\t", "", "9" * 30, "-7"]}

    def deliver(stream: int, lines: list[str], number: int) -> None:
        path = os.path.join(folder, f"stream_id={stream}", f"part-{number:03d}.txt")
        os.makedirs(os.path.dirname(path), exist_ok=True)
        with open(path, "w") as out:
            out.write("".join(f"{line}\n" for line in lines))
        os.utime(path, (1_700_000_000 + number, 1_700_000_000 + number))

    deliver(7, feed[7][:120], 0)
    deliver(7, feed[7][120:130], 1)
    deliver(-8, feed[-8], 0)
    ingest_bare_item_lines(spark, folder, root)
    deliver(7, feed[7][130:260], 2)
    deliver(7, feed[7][260:], 3)
    found = ingest_bare_item_lines(spark, folder, root, max_files_per_trigger=1).collect()
    expected = {(7, i, int(v)) for i, v in enumerate(x for x in feed[7] if x != "junk")} | {(-8, 0, 5), (-8, 1, 6), (-8, 2, -7)}
    assert len(found) == len(expected) and {tuple(r) for r in found} == expected
    assert BareLineIngest(spark, root).rejects().count() == sum(v == "junk" for v in feed[7]) + 2
