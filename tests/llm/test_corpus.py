import pyarrow as pa

from matchlab.llm.corpus import whole_groups


def portions(keys, rows, **options):
    table = pa.table({"key": keys, "at": range(len(keys))})
    return [t.column("at").to_pylist() for t in whole_groups(iter(table.to_batches(2)), "key", rows, **options)]


def test_groups_stay_whole():
    assert portions([1, 1, 1, 1, 1, 2, 3, 3], 2) == [[0, 1, 2, 3, 4], [5], [6, 7]]
    assert portions([], 2) == []


def test_groups_that_may_be_cut_repeat_their_first_row():
    found = portions([-1] * 7 + [2] * 5, 4, may_cut=lambda key: key < 0)
    assert found[0] == [0, 1, 2, 3] and all(part[0] == 0 for part in found if part[-1] < 7)
    assert sorted(set(sum(found, []))) == list(range(12)) and [p for p in found if set(p) & set(range(7, 12))][0][-5:] == list(range(7, 12))
    assert max(map(len, found)) <= 6
