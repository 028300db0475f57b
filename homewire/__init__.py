"""Smart-device message logs on Spark.

Filter broker messages by topic, decode raw payloads into typed state and availability events,
render the receive loop's audit log, turn on/off requests into command messages and keep a
device table up to date, in batch or as Structured Streaming jobs.
"""

from homewire.session import build_session, configure

__all__ = ["build_session", "configure"]
