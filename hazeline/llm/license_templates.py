"""Default licence templates, as ``(label, template)`` pairs."""


def _optional(text: str) -> str:
    return f"<<beginOptional>> {text} <<endOptional>>"


def _replaceable(name: str, min_words: int, max_words: int) -> str:
    return f"<<var;name={name};words={min_words}-{max_words}>>"


# Licence family names without a version.
FAMILY_NAMES = (
    ("gpl", "GNU General Public License"),
    ("apache", "Apache License"),
    ("cc-by", "CC BY"),
    ("mit", "MIT License"),
)

# Licence names with a version or variant, and short rights statements.
NOTICES = (
    (
        "apache-2.0",
        f"Apache {_optional('Software')} License, {_optional('Version')} 2.0",
    ),
    (
        "mpl-2.0",
        f"Mozilla Public License, {_optional('Version')} {_optional('v.')} 2.0",
    ),
    ("agpl", "GNU Affero General Public License"),
    ("lgpl", "GNU Lesser General Public License"),
    *(
        (
            f"gpl-{version}.0",
            f"""GNU General Public License,
            {_optional("as published by the Free Software Foundation;")} {_optional("either")}
            version {version}""",
        )
        for version in (2, 3)
    ),
    *(
        (f"cc-by-{variant.lower()}", f"CC BY-{variant} {_optional('4.0')}")
        for variant in ("SA", "ND", "NC", "NC-SA", "NC-ND")
    ),
    ("cc0-1.0", f"CC0 1.0 {_optional('Universal')}"),
    (
        "unlicense",
        "This is free and unencumbered software released into the public domain.",
    ),
    ("all-rights-reserved", "All rights reserved."),
)

_BSD_CONDITIONS = f"""
    Redistribution and use in source and binary forms, with or without modification, are permitted
    provided that the following conditions are met:
    {_replaceable("bullet", 0, 1)} Redistributions of source code must retain the above copyright
    notice, this list of conditions and the following disclaimer.
    {_replaceable("bullet", 0, 1)} Redistributions in binary form must reproduce the above copyright
    notice, this list of conditions and the following disclaimer in the documentation and/or other
    materials provided with the distribution."""
_BSD_WARRANTY = f'THIS SOFTWARE IS PROVIDED BY {_replaceable("holder", 1, 16)} "AS IS"'

# The grants and conditions of permissive licences, whose texts often omit the licence name.
GRANTS = (
    (
        "mit-text",
        f"""Permission is hereby granted, free of charge, to any person obtaining a copy of this
        software and associated documentation files (the "Software"), to deal in the Software
        without restriction, including without limitation the rights to use, copy, modify, merge,
        publish, distribute, sublicense, and/or sell copies of the Software, and to permit persons
        to whom the Software is furnished to do so, subject to the following conditions:
        The above copyright notice and this permission notice
        {_optional("(including the next paragraph)")} shall be included in all copies or
        substantial portions of the Software.""",
    ),
    (
        "isc",
        f"""Permission to use, copy, modify, and{_optional("/or")} distribute this software for any
        purpose with or without fee is hereby granted, provided that the above copyright notice and
        this permission notice appear in all copies.""",
    ),
    ("bsd-2-clause", f"{_BSD_CONDITIONS} {_BSD_WARRANTY}"),
    (
        "bsd-3-clause",
        f"""{_BSD_CONDITIONS}
        {_replaceable("bullet", 0, 1)} Neither the name of {_replaceable("holder", 1, 16)} nor the
        names of its contributors may be used to endorse or promote products derived from this
        software without specific prior written permission. {_BSD_WARRANTY}""",
    ),
)

TEMPLATES = FAMILY_NAMES + NOTICES + GRANTS
