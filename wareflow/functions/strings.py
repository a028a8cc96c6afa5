"""Deterministic generated text: user logins and display names.

Letters are picked from MD5 digests of ``seed:uid:position``, so the same seed always gives
the same users, on any number of partitions and on retries.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

ALPHABET = "abcdefghijklmnopqrstuvwxyz"


def random_letter(uid: Column, seed: int, position: str) -> Column:
    """One lower-case letter derived from ``md5('<seed>:<uid>:<position>')``."""
    digest = F.md5(F.concat_ws(":", F.lit(str(seed)), uid.cast("string"), F.lit(position)))
    index = F.pmod(F.conv(F.substring(digest, 1, 8), 16, 10).cast("long"), F.lit(len(ALPHABET)))
    return F.substring(F.lit(ALPHABET), (index + 1).cast("int"), 1)


def random_letters(uid: Column, seed: int, count: int, prefix: str) -> Column:
    """``count`` letters, each from its own digest."""
    return F.concat(*[random_letter(uid, seed, f"{prefix}{i}") for i in range(count)])


def login(uid: Column, seed: int = 0) -> Column:
    """``<letter>_<uid>_<five letters>``."""
    return F.concat_ws("_", random_letter(uid, seed, "login0"), uid.cast("string"), random_letters(uid, seed, 5, "login_tail"))


def display_name(uid: Column, seed: int = 0) -> Column:
    """Six letters with the first in upper case."""
    return F.initcap(random_letters(uid, seed, 6, "name"))
