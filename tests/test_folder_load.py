"""Loading a folder of CSV logs; the files are made up for these tests, some malformed on purpose."""

import datetime as dt
from collections import Counter
from decimal import Decimal

from liftlog.plans.folder_load import load_folder, loaded_rows
from liftlog.schemas import  WORKOUT_LOG_COLUMNS, WORKOUT_SETS
from liftlog.sources.store import TableStore

HEADER = "date,day_type,exercise,side,set_number,weight_lbs,reps\n"


def _write(folder, files):
    for (athlete, kind), content in files.items():
        (folder / str(athlete)).mkdir(parents=True, exist_ok=True)
        (folder / str(athlete) / f"{kind}.csv").write_bytes(content.encode())


def _records(df):
    return Counter(tuple(r[c] for c in ("athlete_id", "kind", *WORKOUT_LOG_COLUMNS)) for r in df.collect())


def test_files_bind_their_own_headers_and_fail_alone(spark, tmp_path):
    files = {
        (1, "workout_log"): HEADER + "2026-01-05,pull,row,,1,100,6\n2026-01-05,pull,row,,1,100,6\n",
        (2, "workout_log"): "reps,exercise,date,notes\r\n8,curl,2026-01-06,\"easy, \"\"light\"\"\r\nday\"\r\n",
        (3, "workout_log"): HEADER + "2026-01-05,pull,row,,1,100 lbs,6\n",
        (3, "weight_log"): "date,weight_lbs\n2026-01-05,180.005",
        (4, "weight_log"): "date,weight_lbs",
        (5, "weight_log"): "",
    }
    _write(tmp_path / "logs", files)
    store = TableStore(spark, str(tmp_path / "tables"))
    outcomes = {(r["athlete_id"], r["kind"]): (r["records"], r["passes"]) for r in load_folder(spark, store, str(tmp_path / "logs")).collect()}
    assert outcomes == {(1, "workout_log"): (2, True), (2, "workout_log"): (1, True), (3, "workout_log"): (1, False), (3, "weight_log"): (1, True), (4, "weight_log"): (0, True)}

    def rows():
        return Counter((r["athlete_id"], r["kind"], str(r["date"]), r["exercise"], str(r["weight_lbs"]), r["reps"]) for r in loaded_rows(store).collect())

    first = rows()
    assert first == {(1, "workout_log", "2026-01-05", "row", "100.00", 6): 2, (2, "workout_log", "2026-01-06", "curl", "None", 8): 1, (3, "weight_log", "2026-01-05", None, "180.01", None): 1}
    load_folder(spark, store, str(tmp_path / "logs"))
    assert rows() == first

    # A file that fails later leaves its athlete's rows; one that became empty takes them away.
    _write(tmp_path / "logs", {(1, "workout_log"): HEADER + "someday,pull,row,,1,1,6\n", (2, "workout_log"): HEADER})
    load_folder(spark, store, str(tmp_path / "logs"))
    assert rows() == {k: n for k, n in first.items() if k[0] != 2}


ODD = [
    "plain,text\n", 'a "quoted" word,1\n', '5" bar,2\n', '"a, b",3\r\n', '"two\nlines",4\n', '"doubled ""\n"" quotes",5\n', '"closed" late,6\n', "\n", "\r\n",
    '"",7\n', '"""",8\n', '"\n\n\n",9\n', 'x,"y\n","z\n"\n', '"ends with comma,\n",\n', '"""\n""",10\n', "é日本,11\n",
]


ENDS = [("", ""), ("\ufeff", ""), ("\n", '"cut off'), ("", '"cut off\n'), ("", "last"), ("\ufeff", "last,\r")]
