"""Seeded, partition-independent train/test assignment of games.

A game's side is a pure function of its id: the first eight hex digits of
md5('<seed>:<game_id>') read as an unsigned 32-bit number, compared with the
test share of 2^32. No shuffle, no sampling state, and the same answer for
any partitioning or row order.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Split defaults: seed 42 and a 20% test share.
SPLIT_SEED = 42
TEST_SHARE = 0.2


def split_digest(game_id="game_id", seed: int = SPLIT_SEED) -> Column:
    """Lower-case hex md5 of '<seed>:<game_id>'."""
    gid = F.col(game_id) if isinstance(game_id, str) else game_id
    return F.md5(F.concat(F.lit(f"{seed}:"), gid.cast("string")))


def split_hash(game_id="game_id", seed: int = SPLIT_SEED) -> Column:
    """First eight hex digits of the split digest as an unsigned integer."""
    return F.conv(F.substring(split_digest(game_id, seed), 1, 8), 16, 10).cast("bigint")


def is_test_row(game_id="game_id", seed: int = SPLIT_SEED,
                share: float = TEST_SHARE) -> Column:
    """True for games on the test side of the hash split."""
    return split_hash(game_id, seed).cast("double") < F.lit(share * 4294967296.0)
