"""Tests for the HTTP transport, using a real connection pool with mocked sockets."""

from io import BytesIO
from itertools import count
from unittest.mock import MagicMock, patch

import pytest
import urllib3

from pagelake.sources.fetch import DEFAULT_POLICY, FetchResponse, RetryPolicy, fetch
from pagelake.sources.web import HttpTransport
from tests.support.pages import BASE
from tests.support.tables import assert_same_rows


class ScriptedServer:
    """Fake server that replays responses or exceptions in order and records connections and requests."""

    def __init__(self, *responses):
        self.responses, self.sockets = list(responses), []

    def get_all(self, *urls):
        transport = HttpTransport(make_pool=self._pool)
        with transport.session():
            return [transport.get({"url": url}, 1, 5.0) for url in urls]

    def paths(self):
        """Return the requested paths, grouped by connection."""
        calls_per_socket = (socket.sendall.call_args_list for socket in self.sockets)
        return [
            [call.args[0].split()[1].decode() for call in calls]
            for calls in calls_per_socket
        ]

    def _next(self, *_):
        response = self.responses.pop(0)
        if isinstance(response, Exception):
            return MagicMock(readline=MagicMock(side_effect=response))
        return BytesIO(response)

    def _pool(self, **pool_kwargs):
        server = self

        class Connection(urllib3.connection.HTTPConnection):
            is_verified = True

            @property
            def is_connected(self):
                return self.sock is not None

            def _new_conn(self):
                server.sockets.append(MagicMock(makefile=server._next))
                return server.sockets[-1]

        class Pool(urllib3.HTTPSConnectionPool):
            def _new_conn(self):
                return Connection(self.host)

        manager = urllib3.PoolManager(**pool_kwargs)
        manager.pool_classes_by_scheme = {"https": Pool}
        return manager


def build_http_response(status, body=b"", **headers):
    lines = [f"HTTP/1.1 {status} Scripted", f"Content-Length: {len(body)}"]
    lines += [f"{name.replace('_', '-')}: {value}" for name, value in headers.items()]
    return "\r\n".join([*lines, "", ""]).encode() + body


@pytest.mark.parametrize(
    ("scripted", "expected"),
    [
        (build_http_response(200, "Шифра".encode()), FetchResponse(200, "Шифра")),
        (
            build_http_response(
                200, b"\xd8", content_type="text/html; charset=windows-1251"
            ),
            FetchResponse(200, "Ш"),
        ),
        (build_http_response(404, b"gone"), FetchResponse(404, "gone")),
        (
            build_http_response(503, b"busy", retry_after="1"),
            FetchResponse(503, "busy"),
        ),
        (build_http_response(200, b"\xff"), FetchResponse(error_kind="decode_error")),
        (
            build_http_response(200, b"cut off")[:-3],
            FetchResponse(error_kind="client_error"),
        ),
        (
            build_http_response(302, location="file:///etc/hostname"),
            FetchResponse(error_kind="client_error"),
        ),
        (TimeoutError(), FetchResponse(error_kind="timeout")),
        (ConnectionResetError(), FetchResponse(error_kind="client_error")),
        (
            urllib3.exceptions.NewConnectionError(None, "refused"),
            FetchResponse(error_kind="client_error"),
        ),
    ],
)
def test_maps_responses_and_errors_to_fetch_response(scripted, expected):
    assert ScriptedServer(scripted).get_all(BASE) == [expected]


def test_connection_is_reused_until_reset():
    server = ScriptedServer(
        build_http_response(200, b"a"),
        build_http_response(404),
        ConnectionResetError(),
        build_http_response(200, b"d"),
    )
    responses = server.get_all(*(f"{BASE}/{path}" for path in "abcd"))
    assert [response.status for response in responses] == [200, 404, None, 200]
    assert server.paths() == [["/a", "/b", "/c"], ["/d"]]


def test_url_is_encoded_and_redirects_are_followed():
    server = ScriptedServer(
        build_http_response(302, location="/b"), build_http_response(200, b"b")
    )
    assert server.get_all(f"{BASE}/ш a?x=%20") == [FetchResponse(200, "b")]
    assert server.paths() == [["/%D1%88%20a?x=%20", "/b"]]


def test_slow_body_times_out_and_connection_is_not_reused():
    server = ScriptedServer(
        build_http_response(200, b"x" * 1_000_000), build_http_response(200, b"b")
    )
    with patch("pagelake.sources.web.time") as mock_time:
        mock_time.monotonic.side_effect = count(step=2)
        responses = server.get_all(f"{BASE}/a", f"{BASE}/b")
    assert responses == [FetchResponse(error_kind="timeout"), FetchResponse(200, "b")]
    assert server.paths() == [["/a"], ["/b"]]


def test_partition_count_scales_with_urls_unless_fixed(spark):
    requests_df = spark.range(5_000).selectExpr("string(id) AS url")
    for transport, expected_partitions in (
        (HttpTransport(urls_per_task=10), 500),
        (HttpTransport(tasks=2), 2),
    ):
        assert (
            transport.distribute(requests_df, DEFAULT_POLICY).rdd.getNumPartitions()
            == expected_partitions
        )


def test_transport_rejects_non_http_urls_on_executors(spark):
    urls = [f"file://{__file__}", "data:,x", "not a url"]
    requests_df = spark.createDataFrame([(url,) for url in urls], ["url"])
    fetched_df = fetch(requests_df, HttpTransport(tasks=2), RetryPolicy(attempts=1))
    assert_same_rows(
        fetched_df.select("url", "error_kind"), [(url, "client_error") for url in urls]
    )
