"""HTTP GET requests over keep-alive connections that are reused across pages."""

import http.client
import urllib.error
import urllib.request
from contextlib import AbstractContextManager
from urllib.parse import urlsplit

HEADERS = {"User-Agent": "tierlake/0.1"}
REQUEST_ERRORS = (OSError, http.client.HTTPException)
CONNECTION_CLASSES = {
    "http": http.client.HTTPConnection,
    "https": http.client.HTTPSConnection,
}
REDIRECT_STATUSES = (301, 302, 303, 307, 308)


def _send_request(
    connection: http.client.HTTPConnection, target: str
) -> tuple[int, bytes]:
    try:
        connection.request("GET", target, headers=HEADERS)
        response = connection.getresponse()
        return response.status, response.read()
    except REQUEST_ERRORS:
        connection.close()
        raise


def _get_without_session(url: str, timeout_seconds: float) -> tuple[int, bytes]:
    """Send a one-off request with urllib, which supports redirects, proxies and file mirrors."""
    request = urllib.request.Request(url, headers=HEADERS)
    try:
        with urllib.request.urlopen(request, timeout=timeout_seconds) as response:
            return response.status or 200, response.read()
    except urllib.error.HTTPError as error:
        return error.code, b""


class HttpSession(AbstractContextManager):
    """An HTTP client that keeps one persistent connection per scheme and host."""

    def __init__(self) -> None:
        self._connections: dict[tuple[str, str], http.client.HTTPConnection] = {}

    def __exit__(self, *_: object) -> None:
        for connection in self._connections.values():
            connection.close()

    def get(self, url: str, timeout_seconds: float) -> tuple[int, str | None]:
        """Return the response status and body. The body is None if it is not valid UTF-8."""
        scheme = urlsplit(url).scheme
        is_direct = (
            scheme in CONNECTION_CLASSES and scheme not in urllib.request.getproxies()
        )
        status, content = (self._get_directly if is_direct else _get_without_session)(
            url, timeout_seconds
        )
        if is_direct and status in REDIRECT_STATUSES:
            status, content = _get_without_session(url, timeout_seconds)
        try:
            return status, content.decode("utf-8-sig")
        except UnicodeDecodeError:
            return status, None

    def _get_directly(self, url: str, timeout_seconds: float) -> tuple[int, bytes]:
        scheme, host, path, query, _ = urlsplit(url)
        if (scheme, host) not in self._connections:
            self._connections[scheme, host] = CONNECTION_CLASSES[scheme](
                host, timeout=timeout_seconds
            )
        connection = self._connections[scheme, host]
        target = f"{path or '/'}?{query}".rstrip("?")
        was_open = connection.sock is not None
        try:
            return _send_request(connection, target)
        except ConnectionError:
            # The server may have closed an idle connection; retry once before failing the page.
            if not was_open:
                raise
            return _send_request(connection, target)
