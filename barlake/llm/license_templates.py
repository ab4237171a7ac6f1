"""Templates for common license notices, labeled by SPDX identifier where one exists."""

from typing import NamedTuple


class Template(NamedTuple):
    license: str
    text: str


# Creative Commons 4.0 license abbreviations mapped to their full names.
_CREATIVE_COMMONS = {
    "BY": "Attribution",
    "BY-SA": "Attribution-ShareAlike",
    "BY-ND": "Attribution-NoDerivatives",
    "BY-NC": "Attribution-NonCommercial",
    "BY-NC-SA": "Attribution-NonCommercial-ShareAlike",
    "BY-NC-ND": "Attribution-NonCommercial-NoDerivatives",
}

# The GNU licenses, with their titles and versions.
_GNU = {
    "GPL-2.0": ("GNU General Public License", "2"),
    "GPL-3.0": ("GNU General Public License", "3"),
    "LGPL-2.1": ("GNU Lesser General Public License", "2.1"),
    "LGPL-3.0": ("GNU Lesser General Public License", "3"),
    "AGPL-3.0": ("GNU Affero General Public License", "3"),
}

# License names as they appear in one-line notices, after phrases such as "licensed under".
_NAMES = (
    ("MIT", "the MIT License"),
    ("ISC", "the ISC License"),
    ("Apache-2.0", "the Apache License, Version 2.0"),
    ("Apache-2.0", "the Apache 2.0 License"),
    ("BSD-2-Clause", "the BSD 2-Clause License"),
    ("BSD-3-Clause", "the BSD 3-Clause License"),
    ("MPL-2.0", "the Mozilla Public License, Version 2.0"),
    ("GFDL", "the GNU Free Documentation License"),
    ("CC0-1.0", "CC0 1.0"),
    *(
        (spdx, f"the {title}, version {version}")
        for spdx, (title, version) in _GNU.items()
    ),
    *((f"CC-{terms}-4.0", f"CC {terms} 4.0") for terms in _CREATIVE_COMMONS),
    *(
        (f"CC-{terms}-4.0", f"a Creative Commons {title} 4.0 International License")
        for terms, title in _CREATIVE_COMMONS.items()
    ),
)

# Excerpts that identify full license texts and standard file headers.
_PASSAGES = (
    ("All-Rights-Reserved", "All rights reserved."),
    (
        "MIT",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and "
        'associated documentation files (the "Software"), to deal in the Software without restriction',
    ),
    (
        "ISC",
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is "
        "hereby granted, provided that the above copyright notice and this permission notice appear in all copies.",
    ),
    (
        "BSD-2-Clause",
        "Redistribution and use in source and binary forms, with or without modification, are permitted "
        "provided that the following conditions are met:",
    ),
    (
        "BSD-3-Clause",
        "nor the names of its contributors may be used to endorse or promote products derived from this "
        "software without specific prior written permission.",
    ),
    (
        "MPL-2.0",
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.",
    ),
    (
        "Unlicense",
        "This is free and unencumbered software released into the public domain.",
    ),
    *(
        (
            spdx,
            f"you can redistribute it and/or modify it under the terms of the {title} as published by the "
            f"Free Software Foundation, either version {version} of the License",
        )
        for spdx, (title, version) in _GNU.items()
    ),
)

STANDARD_TEMPLATES = (
    *(Template(*passage) for passage in _PASSAGES),
    *(
        Template(spdx, f"{verb} under {name}")
        for spdx, name in _NAMES
        for verb in ("licensed", "released", "distributed")
    ),
    *(Template(spdx, f"SPDX-License-Identifier: {spdx}") for spdx in dict(_NAMES)),
)
