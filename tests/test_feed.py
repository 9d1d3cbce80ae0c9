"""Tests for downloading and ingesting feed pages. The malformed bodies and the URL are synthetic."""

import io
import json
from unittest.mock import Mock
from urllib.error import HTTPError

import pytest
from kitchenwatch.sources import download
from kitchenwatch.sources.download import Downloader, HttpService
from tests.support import make_fetch, collect_sorted_rows, table


def make_page(*names):
    return [{"dba": name} for name in names]


FETCHES = [
    make_fetch(1, 1, 0, make_page("stale", "stale")),
    make_fetch(2, 1, 0, make_page("a", "a")),
    make_fetch(3, 1, 0, '[{"dba":"cut off'),
    make_fetch(4, 1, 2, []),
    make_fetch(5, 1, 4, make_page("after the end")),
    make_fetch(6, 2, 0, make_page("b")),
    make_fetch(7, 2, 2, [], status=502),
    make_fetch(8, 2, 4, []),
    make_fetch(9, 3, 0, None, status=None),
    make_fetch(10, 4, 0, '{"error":true}'),
    make_fetch(11, 4, 2, make_page("no first page")),
]


def test_download_batch_does_not_reread_earlier_files(spark, tmp_path, monkeypatch):
    def fake_service(offset: int, limit: int):
        return 200, "[{}]" if offset < 5 else "[]"

    parse_spy = Mock(side_effect=download.parse_fetches)
    monkeypatch.setattr(download, "parse_fetches", parse_spy)
    fetches_df = Downloader(
        spark, fake_service, str(tmp_path), page_limit=1, parallel_requests=2
    ).pull(1)
    assert collect_sorted_rows(fetches_df, "fetch_id", "page_offset") == [
        (n + 1, n) for n in range(6)
    ]
    files_read = [
        path for call in parse_spy.call_args_list for path in call.args[0].inputFiles()
    ]
    assert sorted(files_read) == sorted(fetches_df.inputFiles())


def test_http_service_converts_errors_to_responses(monkeypatch):
    def raise_http_error(url, timeout):
        raise HTTPError(url, 429, "slow down", {}, io.BytesIO(url.encode()))

    def raise_timeout(url, timeout):
        raise TimeoutError

    service = HttpService("https://records.invalid/all.json?kind=food")
    monkeypatch.setattr(download, "urlopen", raise_http_error)
    assert service(100, 50) == (
        429,
        f"{service.url}&%24order=%3Aid&%24limit=50&%24offset=100",
    )
    monkeypatch.setattr(download, "urlopen", raise_timeout)
    assert service(0, 50) == (None, None)
