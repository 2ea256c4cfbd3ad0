"""Batch job that computes the dashboard tables."""

from marquee.operators.charts import CHARTS, Selection, draw_chart
from marquee.sources.store import Snapshot, TableStore


def publish_dashboard(
    analytics: TableStore, target: TableStore, selection: Selection | None = None
) -> Snapshot:
    """Compute all six chart tables from one snapshot of the marts and publish them atomically."""
    marts = analytics.snapshot()
    return target.publish({name: draw_chart(marts, name, selection) for name in CHARTS})
