"""A fake API that serves synthetic tenants and records for tests."""

from __future__ import annotations

import json
import re
import sys
from dataclasses import dataclass, field

from pyspark import cloudpickle

from tideline.sources.client import HttpResponse

cloudpickle.register_pickle_by_value(sys.modules[__name__])


@dataclass
class FakeApi:
    """Paginated API that serves ``sizes[tenant]`` records for each tenant.

    Each page returns HTTP 500 ``refusals[tenant, skip]`` times before it succeeds.
    """

    sizes: dict[str, int]
    refusals: dict[tuple[str, int], int] = field(default_factory=dict)

    def __call__(self, path: str, tenant: str | None) -> HttpResponse:
        if tenant is None:
            return HttpResponse(
                200, json.dumps([{"InstallationId": name} for name in self.sizes])
            )
        skip, top = map(int, re.search(r"skip=(\d+)&\$top=(\d+)", path).groups())
        if self.refusals.get((tenant, skip)):
            self.refusals[tenant, skip] -= 1
            return HttpResponse(500, "")
        records = [
            {
                "InstallationId": tenant,
                "Id": record_id,
                "APICreateDate": "2025-03-14T00:00:00",
                "Total": 1.5,
            }
            for record_id in range(self.sizes[tenant])[skip : skip + top]
        ]
        return HttpResponse(200, json.dumps({"value": records}))
