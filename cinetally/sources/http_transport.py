"""HTTP transport for a catalog service that returns a JSON record for ``GET <base_url>/<id>``."""

from collections.abc import Callable
from dataclasses import dataclass, field
from http.client import HTTPException
from urllib.error import HTTPError
from urllib.parse import urlencode, urlsplit
from urllib.request import urlopen

from cinetally.sources.services import ServiceResponse


@dataclass(frozen=True)
class HttpTransport:
    """Request a movie record with its credits. The API key is excluded from results, errors and ``repr``."""

    base_url: str
    api_key: str = field(repr=False)
    timeout_seconds: float = 10.0
    open_url: Callable = field(default=urlopen, repr=False)

    def __post_init__(self) -> None:
        if urlsplit(self.base_url).scheme not in ("http", "https"):
            raise ValueError(
                "the service's base URL must start with http:// or https://"
            )

    def __call__(self, movie_id: int, attempt: int) -> ServiceResponse:
        query = urlencode({"api_key": self.api_key, "append_to_response": "credits"})
        url = f"{self.base_url.rstrip('/')}/{movie_id}?{query}"
        try:
            with self.open_url(url, timeout=self.timeout_seconds) as response:
                return ServiceResponse(
                    response.status, response.read().decode("utf-8", errors="replace")
                )
        except HTTPError as error:
            with error:
                return ServiceResponse(
                    error.code, retry_after=error.headers.get("Retry-After")
                )
        except (OSError, HTTPException):
            return ServiceResponse(None)
