"""Templates for common license notices, keyed by label. Each is the key phrase of one sentence of a notice.

A short template matches only if all its words are present. Templates therefore omit words that vary
between notices, such as a leading "Licensed" or "Released", and each license version has its own.
"""


def _creative_commons_notices(code: str, name: str) -> list[str]:
    versions = ("1.0", "2.0", "2.5", "3.0", "4.0")
    return [
        f"{title} {version}"
        for title in (f"CC {code}", f"Creative Commons {name}")
        for version in versions
    ]


NOTICES = {
    "agpl-3": [
        "GNU Affero General Public License, version 3",
        "You can redistribute it and/or modify it under the terms of the GNU Affero General Public "
        "License as published by the Free Software Foundation, either version 3 of the License",
    ],
    "all-rights-reserved": ["All rights reserved"],
    "apache-1.1": ["Apache Software License, Version 1.1"],
    "apache-2": [
        "Apache License, Version 2.0",
        "SPDX-License-Identifier: Apache-2.0",
    ],
    "bsd": [
        "Redistribution and use in source and binary forms, with or without modification, are "
        "permitted provided that the following conditions are met",
        "SPDX-License-Identifier: BSD",
    ],
    "cc-by": _creative_commons_notices("BY", "Attribution"),
    "cc-by-nc": _creative_commons_notices("BY-NC", "Attribution-NonCommercial"),
    "cc-by-nd": [
        *_creative_commons_notices("BY-ND", "Attribution-NoDerivs"),
        "Creative Commons Attribution-NoDerivatives 4.0",
    ],
    "cc-by-sa": _creative_commons_notices("BY-SA", "Attribution-ShareAlike"),
    "cc0": ["CC0 1.0 Universal"],
    "gpl-2": [
        "GNU General Public License, version 2",
        "You can redistribute it and/or modify it under the terms of the GNU General Public "
        "License as published by the Free Software Foundation, either version 2 of the License",
        "SPDX-License-Identifier: GPL-2.0",
    ],
    "gpl-3": [
        "GNU General Public License, version 3",
        "You can redistribute it and/or modify it under the terms of the GNU General Public "
        "License as published by the Free Software Foundation, either version 3 of the License",
        "SPDX-License-Identifier: GPL-3.0",
    ],
    "isc": [
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or "
        "without fee is hereby granted",
    ],
    "lgpl-2.1": [
        "GNU Lesser General Public License, version 2.1",
        "You can redistribute it and/or modify it under the terms of the GNU Lesser General Public "
        "License as published by the Free Software Foundation, either version 2.1 of the License",
    ],
    "lgpl-3": [
        "GNU Lesser General Public License, version 3",
        "You can redistribute it and/or modify it under the terms of the GNU Lesser General Public "
        "License as published by the Free Software Foundation, either version 3 of the License",
    ],
    "mit": [
        "under the MIT License",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software "
        "and associated documentation files, to deal in the Software without restriction",
        "SPDX-License-Identifier: MIT",
    ],
    "mpl-2": [
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0"
    ],
    "unlicense": [
        "This is free and unencumbered software released into the public domain"
    ],
}
