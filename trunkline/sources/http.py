"""An HTTP implementation of the ``fetch`` callable."""

from collections.abc import Callable, Mapping
from dataclasses import dataclass, field
from urllib.error import HTTPError
from urllib.parse import urlencode
from urllib.request import HTTPCookieProcessor, OpenerDirector, Request, build_opener

from trunkline.sources.remote import Response


@dataclass(repr=False)
class HttpFetcher:
    """Sends request parameters to ``address(host, params)`` as a query string, or as form data if ``post`` is set.

    Each task keeps one cookie session per host. ``sign_in`` is called when a session is opened and
    returns the parameters, such as a form token, that every request must include.
    """

    address: Callable[[str, Mapping[str, str]], str]
    sign_in: Callable[[OpenerDirector, str], Mapping[str, str]] | None = None
    post: bool = False
    timeout: float = 60.0
    _sessions: dict[str, tuple[OpenerDirector, Mapping[str, str]]] = field(
        default_factory=dict, init=False
    )

    def __call__(self, host: str, params: dict[str, str]) -> Response:
        if host not in self._sessions:
            session = build_opener(HTTPCookieProcessor())
            self._sessions[host] = session, (
                self.sign_in(session, host) if self.sign_in else {}
            )
        session, session_params = self._sessions[host]
        url = self.address(host, params)
        encoded_params = urlencode({**session_params, **params})
        request = (
            Request(url, encoded_params.encode())
            if self.post
            else Request(f"{url}?{encoded_params}" if encoded_params else url)
        )
        try:
            response = session.open(request, timeout=self.timeout)
        except HTTPError as error:
            response = error
        with response:
            body = response.read().decode(
                response.headers.get_content_charset("utf-8"), errors="replace"
            )
            # Strip the query string from the returned URL because it may contain a token.
            return Response(
                response.status, body, response.url.removesuffix(f"?{encoded_params}")
            )
