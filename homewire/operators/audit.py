"""The receive loop's audit trail as a table of numbered text lines.

Line 0 of every message is 'RAW <topic> (<n> bytes)'.  A state event adds 'RAW JSON: <doc>'
and 'Device <device> state: true|false'; an availability event adds 'Device <device> is
<online>'.  Lines come from one projection and a posexplode, with no join or shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from homewire.functions import payload as P
from homewire.functions.columns import with_once
from homewire.operators.decode import AVAILABILITY, STATE, annotate


def event_log(messages: DataFrame) -> DataFrame:
    """seq, line_no, line for every message, decodable or not."""
    a = with_once(annotate(messages), _j=F.when(F.col("outcome") == STATE, P.canonical_json(F.col("doc"))))
    state = F.col("outcome") == STATE
    avail = F.col("outcome") == AVAILABILITY
    size = F.concat(F.lit("RAW "), F.col("topic"), F.lit(" ("), F.col("n_bytes").cast("string"), F.lit(" bytes)"))
    second = F.when(state, F.concat(F.lit("RAW JSON: "), F.coalesce(P.exact_text(F.col("text")), P.unwrap_json(F.col("_j"))))).when(
        avail, F.concat(F.lit("Device "), F.col("device"), F.lit(" is "), P.unicode_trim(F.col("text")))
    )
    flag = F.when(P.switch_flag(F.col("doc"), P.WRAPPED), F.lit("true")).otherwise(F.lit("false"))
    third = F.when(state, F.concat(F.lit("Device "), F.col("device"), F.lit(" state: "), flag))
    lines = F.array_compact(F.array(size, second, third))
    return a.select("seq", F.posexplode(lines).alias("line_no", "line")).select(
        "seq", F.col("line_no").cast("int").alias("line_no"), "line"
    )
