"""Structured Streaming jobs that incrementally update tables as source files arrive.

No job uses a watermark: late data is never dropped, so the tables always match the batch result.
"""

from tillroll.streaming.buyers import RfmMetricsStream, UserScoresStream
from tillroll.streaming.counts import (
    DailyFunnelStream,
    MonthlyActiveUsersStream,
    PurchaseFunnelStream,
)
from tillroll.streaming.lines import (
    CategoryPairsStream,
    OrderUpdatesStream,
    StagingStream,
)

STREAMS = {
    job.name: job
    for job in (
        StagingStream,
        PurchaseFunnelStream,
        DailyFunnelStream,
        MonthlyActiveUsersStream,
        RfmMetricsStream,
        CategoryPairsStream,
        OrderUpdatesStream,
        UserScoresStream,
    )
}
