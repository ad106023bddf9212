"""Links between the segments of a busy device, against a fold over all pings."""

import random

import pytest

from pingroute.operators import segments


@pytest.mark.parametrize("either", [False, True])
def test_segments_end_where_a_fold_ends(monkeypatch, either):
    draw = random.Random(3)
    for _ in range(400):
        monkeypatch.setattr(segments, "_BLOCK_ROWS", draw.choice([2, 4, 256]))
        clocks = draw.choice([5, 50])
        pings = [(draw.randint(0, clocks), draw.randint(0, 3), draw.randint(0, 3)) for _ in range(draw.randint(1, 60))]
        segment = segments.Segment(pings, either)
        assert sorted(segment.last_pings()) == [
            i for i, p in enumerate(pings) if not any(segments.accepts(p, q, either) for q in pings[i + 1:])]
        for _ in range(5):
            last = start = (draw.randint(-1, 40), draw.randint(0, 3), draw.randint(0, 3))
            end = None
            for place, ping in enumerate(pings):
                if segments.accepts(last, ping, either):
                    last, end = ping, place
            few = segments.deciding(pings, either)
            assert len(few) <= 5 and any(segments.accepts(start, p, either) for p in few) == (end is not None)
            if end is not None:
                assert segment.end_from(start) == end


@pytest.mark.parametrize("either", [False, True])
def test_search_finds_the_first_set(either):
    draw = random.Random(4)
    for _ in range(300):
        sets = [[(draw.randint(0, 9), draw.randint(0, 2), draw.randint(0, 2)) for _ in range(draw.randint(0, 3))]
                for _ in range(draw.randint(1, 20))]
        search = segments.Search(sets, either)
        last, start = (draw.randint(-1, 9), draw.randint(0, 2), draw.randint(0, 2)), draw.randint(0, len(sets))
        holding = [i for i in range(start, len(sets)) if any(segments.accepts(last, p, either) for p in sets[i])]
        assert search.first(last, start) == (holding[0] if holding else None)
