"""Standard notice templates used to detect common licenses."""

from typing import NamedTuple


class Template(NamedTuple):
    """A license notice template.

    Templates in a family differ by only a few words, so only the best match per family is kept for a block of text.
    """

    label: str
    family: str
    text: str


# Phrases that explicitly name a license, mapped to their labels.
PHRASES = {
    "mit license": "mit",
    "apache license": "apache",
    "general public license": "gpl",
}

# Label-to-name mappings for the GNU and Creative Commons licenses.
GNU_NAMES = {"gpl": "General", "lgpl": "Lesser General", "agpl": "Affero General"}
COMMONS_NAMES = {
    "cc-by": "Attribution",
    "cc-by-sa": "Attribution-ShareAlike",
    "cc-by-nd": "Attribution-NoDerivatives",
    "cc-by-nc": "Attribution-NonCommercial",
    "cc-by-nc-sa": "Attribution-NonCommercial-ShareAlike",
    "cc-by-nc-nd": "Attribution-NonCommercial-NoDerivatives",
}

GNU_NOTICES = [
    "licensed under the GNU {name} Public License",
    "you can redistribute it and/or modify it under the terms of the GNU {name} Public License as published by "
    "the Free Software Foundation",
]
COMMONS_NOTICES = [
    "licensed under {label} 4.0",
    "licensed under a Creative Commons {name} 4.0 International License",
]

# The grant clause or standard one-line notice for each remaining license.
OTHER_NOTICES = {
    "mit": [
        "released under the MIT License",
        "licensed under the MIT License",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and "
        "associated documentation files (the Software), to deal in the Software without restriction",
    ],
    "apache": [
        "Licensed under the Apache License, Version 2.0",
        "Licensed to the Apache Software Foundation (ASF) under one or more contributor license agreements",
    ],
    "bsd": [
        "Redistribution and use in source and binary forms, with or without modification, are permitted provided "
        "that the following conditions are met",
    ],
    "isc": [
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is "
        "hereby granted",
    ],
    "mpl": [
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0"
    ],
    "epl": [
        "This program and the accompanying materials are made available under the terms of the Eclipse Public"
    ],
    "unlicense": [
        "This is free and unencumbered software released into the public domain"
    ],
    "cc0": ["CC0 1.0 Universal Public Domain Dedication"],
}

TEMPLATES = [
    *(
        Template(label, label, text)
        for label, notices in OTHER_NOTICES.items()
        for text in notices
    ),
    *(
        Template(label, "gnu", text.format(name=name))
        for label, name in GNU_NAMES.items()
        for text in GNU_NOTICES
    ),
    *(
        Template(label, "commons", text.format(label=label, name=name))
        for label, name in COMMONS_NAMES.items()
        for text in COMMONS_NOTICES
    ),
]
