"""Column expressions: local report hours, id narrowing and counting rules.

Every function here returns a native Spark ``Column``; nothing leaves the JVM.
"""

from adtally.functions.ids import narrow_id
from adtally.functions.measures import (
    dsp_outcome,
    media_outcome,
    tracker_outcome,
)
from adtally.functions.time import (
    REPORT_ZONE,
    epoch_millis,
    local_date,
    local_hour,
    local_time,
)

__all__ = [
    "REPORT_ZONE",
    "dsp_outcome",
    "epoch_millis",
    "local_date",
    "local_hour",
    "local_time",
    "media_outcome",
    "narrow_id",
    "tracker_outcome",
]
