"""License templates written in the markup of the SPDX matching guidelines.

`<<beginOptional>>` and `<<endOptional>>` enclose optional text. `<<var;match="a|b c">>` matches
one of the listed alternatives, and `<<var;match=".{1,8}">>` matches any one to eight words.
"""

# Maps each phrase that counts as a license mention to its label.
BASE_PHRASES = {
    "mit license": "mit",
    "apache license": "apache",
    "general public license": "gpl",
}

_LICENSED_UNDER = '<<var;match="licensed|licenced|released|distributed|available|provided|published">> under'
_OPTIONAL_TERMS_PREFIX = '<<beginOptional>>the terms of<<endOptional>> <<beginOptional>><<var;match="the|a|an">><<endOptional>>'
_LICENSE = '<<var;match="license|licence">>'
_HOLDER = '<<var;match=".{1,8}">>'
_CC_VERSION = '<<var;match="1.0|2.0|2.5|3.0|4.0|license">>'
_LIST_MARKER = '<<beginOptional>><<var;match="1|2|3|a|b|c">><<endOptional>>'

_BSD_CLAUSES = f"""
    Redistribution and use in source and binary forms, with or without modification, are permitted provided that
    the following conditions are met: {_LIST_MARKER} Redistributions of source code must retain the above copyright notice,
    this list of conditions and the following disclaimer. {_LIST_MARKER} Redistributions in binary form must reproduce the
    above copyright notice, this list of conditions and the following disclaimer in the documentation and/or other
    materials provided with the distribution.
"""
_BSD_DISCLAIMER = f'THIS SOFTWARE IS PROVIDED BY {_HOLDER} "AS IS"'

# GNU and Creative Commons Attribution license variants, keyed by label.
_GNU_VARIANTS = {"gpl": "", "lgpl": '<<var;match="Lesser|Library">>', "agpl": "Affero"}
_CC_VARIANTS = {
    "cc-by": "",
    "cc-by-sa": "ShareAlike",
    "cc-by-nd": "NoDerivatives",
    "cc-by-nc": "NonCommercial",
    "cc-by-nc-sa": "NonCommercial ShareAlike",
    "cc-by-nc-nd": "NonCommercial NoDerivatives",
}

# (label, template) pairs for license grants and standard notices.
TEMPLATES = (
    ("mit", f"{_LICENSED_UNDER} {_OPTIONAL_TERMS_PREFIX} MIT {_LICENSE}"),
    (
        "mit",
        """
        Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated
        documentation files <<beginOptional>>(the "Software")<<endOptional>>, to deal in the Software without
        restriction, including without limitation the rights to use, copy, modify, merge, publish, distribute,
        sublicense, and/or sell copies of the Software, and to permit persons to whom the Software is furnished to do
        so, subject to the following conditions: The above copyright notice and this permission notice
        <<beginOptional>>(including the next paragraph)<<endOptional>> shall be included in all copies or substantial
        portions of the Software.
        """,
    ),
    (
        "apache",
        f"{_LICENSED_UNDER} {_OPTIONAL_TERMS_PREFIX} Apache <<beginOptional>>Software<<endOptional>> {_LICENSE}",
    ),
    ("bsd-2-clause", f"{_BSD_CLAUSES} {_BSD_DISCLAIMER}"),
    (
        "bsd-3-clause",
        f"""
        {_BSD_CLAUSES} {_LIST_MARKER} Neither the name of {_HOLDER} nor the names of its contributors may be used to endorse
        or promote products derived from this software without specific prior written permission. {_BSD_DISCLAIMER}
        """,
    ),
    (
        "isc",
        """
        Permission to use, copy, modify, and<<beginOptional>>/or<<endOptional>> distribute this software for any
        purpose with or without fee is hereby granted, provided that the above copyright notice and this permission
        notice appear in all copies.
        """,
    ),
    (
        "mpl",
        f'This <<var;match="Source Code Form|file">> is subject to the terms of the Mozilla Public {_LICENSE}',
    ),
    ("mpl", f"{_LICENSED_UNDER} {_OPTIONAL_TERMS_PREFIX} Mozilla Public {_LICENSE}"),
    (
        "unlicense",
        "This is free and unencumbered software released into the public domain.",
    ),
    (
        "cc0",
        f'{_LICENSED_UNDER} {_OPTIONAL_TERMS_PREFIX} <<var;match="CC0|Creative Commons Zero">>',
    ),
    ("all-rights-reserved", "All rights reserved."),
    *(
        (
            label,
            f"{prefix} {_OPTIONAL_TERMS_PREFIX} GNU {variant} General Public {_LICENSE}",
        )
        for label, variant in _GNU_VARIANTS.items()
        for prefix in (
            _LICENSED_UNDER,
            "you can redistribute it and/or modify it under",
        )
    ),
    *(
        (
            label,
            f'<<var;match="{label}|Creative Commons Attribution {variant}">> {_CC_VERSION}',
        )
        for label, variant in _CC_VARIANTS.items()
    ),
)
