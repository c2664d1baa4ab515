"""Built-in transports for calling a live HTTP service and for replaying recorded captures."""

from __future__ import annotations

import urllib.error
import urllib.parse
import urllib.request
from collections.abc import Mapping, Sequence
from typing import Any

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from earshot.operators.ordering import top_k
from earshot.session import get_parallelism
from earshot.sources.fetch import Response, Transport


def http_transport(
    private_params: Mapping[str, str] | None = None,
    *,
    concurrency: int = 4,
    timeout_s: float = 30.0,
) -> Transport:
    """GET each request's ``url``. ``private_params``, such as an API key, are added only at send time."""
    private_query = urllib.parse.urlencode(private_params or {})

    def send(request: Mapping[str, Any], attempt: int) -> Response:
        url = urllib.parse.urlsplit(request["url"])
        full_url = url._replace(
            query="&".join(filter(None, (url.query, private_query)))
        )
        try:
            with urllib.request.urlopen(
                full_url.geturl(), timeout=timeout_s
            ) as response:
                return Response(
                    response.status, response.read().decode(errors="replace")
                )
        except urllib.error.HTTPError as error:
            return Response(error.code, None)

    return Transport(
        send,
        concurrency=concurrency,
        first_pause_s=1.0,
        commit_every=1000 * concurrency,
    )


def recorded_transport(
    captures: DataFrame, join_keys: Sequence[str], *, max_attempts: int = 3
) -> Transport:
    """Replay requests offline against ``captures``, which has ``capture_id``, ``http_status`` and ``body``.

    A request's n-th attempt gets its n-th capture, or its last if there are fewer. Captures are
    joined to the requests on ``join_keys``, so this scales to an archive of any size.
    """
    ranked_captures = top_k(captures, join_keys, ["capture_id"], max_attempts)
    sorted_responses = F.sort_array(
        F.collect_list(F.struct("rank", "http_status", "body"))
    )
    recordings = ranked_captures.groupBy(*join_keys).agg(
        sorted_responses.alias("recording")
    )

    def send(request: Mapping[str, Any], attempt: int) -> Response:
        if request["recording"] is None:
            return Response(404, None)
        capture = request["recording"][:attempt][-1]
        return Response(capture["http_status"], capture["body"])

    return Transport(
        send,
        concurrency=get_parallelism(captures.sparkSession),
        max_attempts=max_attempts,
        prepare=lambda requests: requests.join(recordings, list(join_keys), "left"),
        endless=False,
    )
