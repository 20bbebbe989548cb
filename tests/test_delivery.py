"""Raw files of a delivery: exact text, both formats, unknown suffixes."""

from __future__ import annotations

import pytest

from reelcast.sources import delivery


def test_files_come_back_as_stored(spark, tmp_path):
    # made-up rows
    (tmp_path / "ratings.dat").write_text("1::7::4::100\n1::7::4::100\n2::9::::\n3::8::0.5::5\n")
    (tmp_path / "users.csv").write_text('UserID,Gender,Age,Occupation,Zip\n1,F,25,3,"01234, x"\n2,,,,00501\n')
    (tmp_path / "movies.dat").write_bytes('7:: "Amélie" \\ (2001), "x::Drama|\n9::#1, 2::\n'.encode("latin-1"))
    rows = delivery.import_delivery(spark, *[str(tmp_path / n) for n in ("ratings.dat", "users.csv", "movies.dat")], str(tmp_path / "out"))
    assert sorted(map(tuple, rows.collect()), key=str) == [
        (1, 7, 4.0, 100, "F", 25, 3, "01234, x", ' "Amélie" \\ (2001), "x', "Drama|"),
        (1, 7, 4.0, 100, "F", 25, 3, "01234, x", ' "Amélie" \\ (2001), "x', "Drama|"),
        (2, 9, None, None, None, None, None, "00501", "#1, 2", None),
        (3, 8, 0.5, 5, None, None, None, None, None, None)]


def test_other_suffixes_are_refused(spark):
    with pytest.raises(ValueError, match="ratings.txt"):
        delivery.read_delivered(spark, "ratings.txt", delivery.RATINGS)
