"""Templates for common licence notices, written in the markup that `linebook.llm.licenses` compiles."""

from dataclasses import dataclass


@dataclass(frozen=True)
class Template:
    """A pattern that assigns `label` to a matching text, with the `confidence` that the licence actually applies.

    In the `markup`, `[...]` is an optional group, `(...|...)` an alternation, and `<name:8>` a wildcard matching one
    to eight words. Groups may be nested. All other words are mandatory; case and punctuation are ignored.
    """

    label: str
    markup: str
    confidence: float = 1.0


# The names of three licence families. Confidence is low because a text may only be discussing the licence.
MENTIONS = (
    Template("mit", "MIT License", 0.5),
    Template("apache", "Apache License", 0.5),
    Template("gpl", "General Public License", 0.5),
)

_GRANT_MARKUP = (
    "(licensed|released|distributed|published|available) under [the terms of] [the|a]"
)

# Maps each GNU licence's short name to its full name and published versions.
_GNU_LICENSES = {
    "gpl": ("General Public License", ("1.0", "2.0", "3.0")),
    "lgpl": ("(Lesser|Library) General Public License", ("2.0", "2.1", "3.0")),
    "agpl": ("Affero General Public License", ("3.0",)),
    "gfdl": ("Free Documentation License", ("1.1", "1.2", "1.3")),
}

# Maps each Creative Commons licence's short name to its full name.
_CREATIVE_COMMONS = {
    "by": "Attribution",
    "by-sa": "Attribution-ShareAlike",
    "by-nd": "Attribution-NoDerivatives",
    "by-nc": "Attribution-NonCommercial",
    "by-nc-sa": "Attribution-NonCommercial-ShareAlike",
    "by-nc-nd": "Attribution-NonCommercial-NoDerivatives",
}

_BSD_CONDITIONS = """
    Redistribution and use in source and binary forms, with or without modification, are permitted provided that the
    following conditions are met: [<bullet:1>] Redistributions of source code must retain the [above] copyright notice,
    this list of conditions and the following disclaimer. [<bullet:1>] Redistributions in binary form must reproduce
    the [above] copyright notice, this list of conditions and the following disclaimer in the documentation and/or other
    materials provided with the distribution.
"""
_BSD_ADVERTISING = """
    [<bullet:1>] All advertising materials mentioning features or use of this software must display the following
    (acknowledgement|acknowledgment)
"""
_BSD_NO_ENDORSEMENT = """
    [<bullet:1>] (Neither <holder:15> nor <holder:15> may | The (name|names) <holder:15> may not) be used to endorse or
    promote products derived from this software without [specific] prior written permission.
"""


def _build_gnu_notice(short_name: str, full_name: str, version: str) -> Template:
    """Build a template for one version of a GNU licence, matching its notices and the header of the licence text."""
    major, minor = version.split(".")
    version_markup = f"{major} [0]" if minor == "0" else version
    # Accept "version 2" as 2.0 only where it cannot be a prefix of "version 2.1".
    trailing_version, date_markup = (
        (version, "<date:2>")
        if (short_name, major) == ("lgpl", "2")
        else (version_markup, "<date:3>")
    )
    return Template(
        f"{short_name}-{version}",
        f"""({_GRANT_MARKUP} | and/or modify (it|them|this document) under the terms of the) [GNU] {full_name}
              [as published by the Free Software Foundation;] [either]
              (version {trailing_version} | v{trailing_version} | version {version_markup} (of the License | or | only))
            | GNU {full_name} Version {version_markup}, {date_markup} Copyright (C) <years:6> Free Software Foundation""",
    )


NOTICES = (
    Template("mit", f"{_GRANT_MARKUP} MIT (License|Licence)"),
    Template(
        "mit",
        """Permission is hereby granted, free of charge, to any person obtaining a copy of <work:12> to deal in the
        <work:2> without restriction, including without limitation the rights to use, copy, modify, merge, publish,
        distribute, (sublicense|sub-license), and/or sell copies of the <work:2> and to permit persons to whom the
        <work:2> (is|are) furnished to do so, subject to the following conditions: The above copyright notice and this
        permission notice [including the next paragraph] shall be included in all copies or substantial portions of the
        <work:1>""",
    ),
    Template(
        "apache-2.0",
        f"""{_GRANT_MARKUP} Apache License, ([Version] 2.0 | v2.0)
        [the "License"; you may not use this <work:2> except in compliance with the License]""",
    ),
    Template(
        "bsd-2-clause",
        f'{_BSD_CONDITIONS} This software is provided by <holder:12> "as is"',
    ),
    Template("bsd-3-clause", _BSD_CONDITIONS + _BSD_NO_ENDORSEMENT),
    Template("bsd-4-clause", _BSD_CONDITIONS + _BSD_ADVERTISING),
    Template(
        "zlib",
        """Permission is granted to anyone to use this software for any purpose, including commercial applications, and
        to alter it and redistribute it freely, subject to the following restrictions: [<bullet:1>] The origin of this
        software must not be misrepresented""",
    ),
    Template(
        "bsl-1.0",
        f"""({_GRANT_MARKUP} Boost Software License, Version 1.0
            | Permission is hereby granted, free of charge, to any person or organization obtaining a copy of the
              software and accompanying documentation covered by this license)""",
    ),
    Template(
        "isc",
        """Permission to use, copy, modify, and[/or] distribute this software for any purpose with or without fee is
        hereby granted, provided that the above copyright notice and this permission notice appear in all copies.""",
    ),
    Template(
        "mpl-2.0",
        f"(is subject to the terms of the | {_GRANT_MARKUP}) Mozilla Public License, [v.|version] 2.0",
    ),
    Template(
        "unlicense",
        "This is free and unencumbered software released into the public domain.",
    ),
    Template("cc0-1.0", f"{_GRANT_MARKUP} [Creative Commons] CC0 [1.0] [Universal]"),
    *(
        _build_gnu_notice(short_name, full_name, version)
        for short_name, (full_name, versions) in _GNU_LICENSES.items()
        for version in versions
    ),
    *(
        Template(
            f"cc-{short_name}-{version}",
            f"{_GRANT_MARKUP} (CC {short_name} | Creative Commons {full_name}) {version}",
        )
        for short_name, full_name in _CREATIVE_COMMONS.items()
        for version in ("3.0", "4.0")
    ),
)

# Notice labels are SPDX identifiers, which source files can use to declare their licence in one line.
SPDX_TAGS = tuple(
    Template(label, f"SPDX-License-Identifier: {label}")
    for label in sorted({notice.label for notice in NOTICES})
)

ALL_RIGHTS_RESERVED = Template(
    "all-rights-reserved", "[Copyright <holder:10>] All rights reserved.", 0.8
)

TEMPLATES = (*MENTIONS, *NOTICES, *SPDX_TAGS, ALL_RIGHTS_RESERVED)
