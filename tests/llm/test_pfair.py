from collections import Counter

from hypothesis import given, settings
from hypothesis import strategies as st

from staygrid.llm import pfair, queries
from staygrid.llm.pfair import Tiers
from tests.support import frame


@settings(deadline=None, max_examples=300)
@given(
    st.lists(st.tuples(st.integers(1, 60), st.integers(1, 5)), max_size=8),
    st.integers(1, 50),
)
def test_segment_end_state_matches_sequential_pass(tier_specs, segment_length):
    tiers = Tiers(tier_specs)
    served = [0] * len(tier_specs)
    for start in range(0, tiers.total, segment_length):
        slots = range(start, min(start + segment_length, tiers.total))
        end_state = tiers.settle(slots, served, tiers.trial(slots))
        assert [slot for *_, slot in tiers.fill(slots, served)] == list(slots)
        assert end_state == served
    assert served == [quota * n_sources for quota, n_sources in tier_specs]


def test_mixture_is_independent_of_segment_length(spark, monkeypatch, tmp_path):
    doc_counts = Counter(a=900, b=400, c=400, d=14, e=14, f=3, g=1)
    docs_df = frame(
        spark, "doc_id long, source string", list(enumerate(doc_counts.elements()))
    )
    docs_df.write.parquet(str(tmp_path / "documents.parquet"))

    def collect_schedule():
        return (
            queries.mixture_schedule(spark, str(tmp_path)).orderBy("position").collect()
        )

    baseline_schedule = collect_schedule()
    monkeypatch.setattr(pfair, "STRETCH_SLOTS", 150)
    schedule = collect_schedule()
    mixture = [row for row in schedule if row.in_mixture]
    assert len(mixture) == 1480
    assert Counter(row.source for row in mixture) == {**doc_counts, "a": 648}
    assert [row.position for row in mixture] == list(range(1480))
    assert all(row.release <= row.slot < row.deadline for row in schedule)
    assert schedule == baseline_schedule
