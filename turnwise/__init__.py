"""turnwise: Spark jobs over the records of a phone voice assistant.

A caller speaks, the telephony provider posts the transcript as a form webhook,
then fetches an audio URL that carries the question. The service looks the
question up in a 24-hour response store and, on a miss, asks an agent for a
streamed (server-sent-event) answer and a speech service for audio.

This package turns those raw records into tables: it decodes webhooks, fetch URLs
and log lines, routes turns, groups them into calls, deduplicates questions within
a time-to-live, looks responses up as of a time, reassembles streamed answers and
replays or enriches unanswered questions. Every job is a DataFrame plan (batch or
Structured Streaming); Python runs only for sequential per-key state and for
user-supplied answer and speech functions.
"""

from turnwise.session import configure_session

__all__ = ["configure_session"]
