"""Fake transports. Classes are defined locally so they can be serialized to executors."""

from contextlib import contextmanager
from uuid import uuid4

from pagelake.sources.fetch import FetchResponse, Transport


def logging_transport(log_file, pages):
    """Return a transport that logs each request and serves ``pages``, or 404 for unknown URLs."""

    class LoggingTransport(Transport):
        @contextmanager
        def session(self):
            self.name = uuid4().hex
            yield

        def distribute(self, requests, policy):
            return requests.coalesce(1)

        def get(self, request, attempt_no, timeout_seconds):
            url = request["url"]
            with log_file.open("a") as log:
                log.write(f"{self.name} {url}\n")
            return (
                FetchResponse(200, pages[url]) if url in pages else FetchResponse(404)
            )

    return LoggingTransport()


def read_request_log(log_file):
    """Return the session ID and URL of each logged request."""
    lines = log_file.read_text().splitlines() if log_file.exists() else []
    return [tuple(line.split(" ", 1)) for line in lines]


def fixed_transport(responses):
    """Return a transport that responds with ``responses[url]`` on every attempt."""

    class FixedTransport(Transport):
        def get(self, request, attempt_no, timeout_seconds):
            return responses[request["url"]]

    return FixedTransport()


def broken_transport():
    class BrokenTransport(Transport):
        def distribute(self, requests, policy):
            return requests

        def get(self, request, attempt_no, timeout_seconds):
            raise RuntimeError("unplugged")

    return BrokenTransport()
