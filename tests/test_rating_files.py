"""Rating export files read from storage: both formats, headers, dirty lines and bad suffixes."""

from __future__ import annotations

import pytest

from reelcast.sources.ratings_files import read_rating_files


def test_dat_and_csv_files(spark, tmp_path):
    dat = tmp_path / "ratings.dat"
    # made-up export lines for the test, with a byte-order mark, a blank line and a broken line
    dat.write_text("\ufeff1::10::5::978300760\n2::20::3::978302109\r\n\n3::x::4::1\n")
    csv = tmp_path / "ratings.csv"
    csv.write_text("UserID,MovieID,Rating,Timestamp\n4,40,2,978301968\n5,50,9,978300275\n")
    got = sorted((r.user_id, r.movie_id, r.rating, r.ts)
                 for r in read_rating_files(spark, [str(dat), str(csv)]).collect())
    assert got == [(1, 10, 5.0, 978300760), (2, 20, 3.0, 978302109), (4, 40, 2.0, 978301968)]


def test_other_suffix_is_an_error(spark, tmp_path):
    txt = tmp_path / "ratings.txt"
    txt.write_text("1::10::5::978300760\n")
    with pytest.raises(ValueError):
        read_rating_files(spark, str(txt))
