"""Known sentences of licences and the rules by which they show one."""

from __future__ import annotations

# Known sentences of public licence texts and notices, by identifier.
SENTENCES = {
    "mit-notice": "Released under the MIT License.",
    "mit-short": "Licensed under the MIT License.",
    "mit-grant": "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files (the \"Software\"), to deal in the Software without restriction, including without limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and to permit persons to whom the Software is furnished to do so, subject to the following conditions:",
    "mit-condition": "The above copyright notice and this permission notice shall be included in all copies or substantial portions of the Software.",
    "isc-grant": "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted, provided that the above copyright notice and this permission notice appear in all copies.",
    "apache-notice": "Licensed under the Apache License, Version 2.0.",
    "apache-grant": "Licensed under the Apache License, Version 2.0 (the \"License\"); you may not use this file except in compliance with the License.",
    "apache-copy": "You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0",
    "gpl3-notice": "This work is licensed under the GNU General Public License, version 3.",
    "gpl-grant": "you can redistribute it and/or modify it under the terms of the GNU General Public License as published by the Free Software Foundation, either version 3 of the License, or (at your option) any later version.",
    "gpl-copy": "You should have received a copy of the GNU General Public License along with this program.",
    "cc-by-notice": "Licensed under CC BY 4.0.",
    "cc-by-sa-notice": "Licensed under CC BY-SA 4.0.",
    "cc-by-nc-notice": "Licensed under CC BY-NC 4.0.",
    "apache-terms": "\"License\" shall mean the terms and conditions for use, reproduction, and distribution as defined by Sections 1 through 9 of this document.",
    "gpl3-only-grant": "you can redistribute it and/or modify it under the terms of the GNU General Public License as published by the Free Software Foundation, version 3 of the License.",
    "gpl3-terms": "\"This License\" refers to version 3 of the GNU General Public License.",
    "gpl2-grant": "you can redistribute it and/or modify it under the terms of the GNU General Public License as published by the Free Software Foundation; either version 2 of the License, or (at your option) any later version.",
    "gpl2-only-grant": "you can redistribute it and/or modify it under the terms of the GNU General Public License version 2 as published by the Free Software Foundation.",
    "gpl2-only-license": "you can redistribute it and/or modify it under the terms of the GNU General Public License as published by the Free Software Foundation; version 2 of the License.",
    "gpl2-terms": "This License applies to any program or other work which contains a notice placed by the copyright holder saying it may be distributed under the terms of this General Public License.",
    "gpl-example": "To do so, attach the following notices to the program.",
    "lgpl2-grant": "you can redistribute it and/or modify it under the terms of the GNU Library General Public License as published by the Free Software Foundation; either version 2 of the License, or (at your option) any later version.",
    "lgpl2-terms": "This License Agreement applies to any software library which contains a notice placed by the copyright holder or other authorized party saying it may be distributed under the terms of this Library General Public License (also called \"this License\").",
    "lgpl21-grant": "you can redistribute it and/or modify it under the terms of the GNU Lesser General Public License as published by the Free Software Foundation; either version 2.1 of the License, or (at your option) any later version.",
    "lgpl21-terms": "This License Agreement applies to any software library or other program which contains a notice placed by the copyright holder or other authorized party saying it may be distributed under the terms of this Lesser General Public License (also called \"this License\").",
    "lgpl3-grant": "you can redistribute it and/or modify it under the terms of the GNU Lesser General Public License as published by the Free Software Foundation, either version 3 of the License, or (at your option) any later version.",
    "lgpl3-terms": "As used herein, \"this License\" refers to version 3 of the GNU Lesser General Public License, and the \"GNU GPL\" refers to version 3 of the GNU General Public License.",
    "lgpl-example": "To apply these terms, attach the following notices to the library.",
    "agpl3-grant": "you can redistribute it and/or modify it under the terms of the GNU Affero General Public License as published by the Free Software Foundation, either version 3 of the License, or (at your option) any later version.",
    "agpl3-terms": "\"This License\" refers to version 3 of the GNU Affero General Public License.",
    "bsd-grant": "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met:",
    "bsd-source": "Redistributions of source code must retain the above copyright notice, this list of conditions and the following disclaimer.",
    "bsd-binary": "Redistributions in binary form must reproduce the above copyright notice, this list of conditions and the following disclaimer in the documentation and/or other materials provided with the distribution.",
    "bsd-advertising": "All advertising materials mentioning features or use of this software must display the following acknowledgement:",
    "bsd-name": "Neither the name of ... may be used to endorse or promote products derived from this software without specific prior written permission.",
    "bsd-disclaimer": "This software is provided by ... as is and any express or implied warranties, including, but not limited to, the implied warranties of merchantability and fitness for a particular purpose are disclaimed.",
    "mpl2-notice": "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.",
    "mpl2-terms": "means each individual or legal entity that creates, contributes to the creation of, or owns Covered Software.",
    "unlicense-grant": "This is free and unencumbered software released into the public domain.",
    "cc0-notice": "To the extent possible under law, ... waived all copyright and related or neighboring rights to ...",
    "cc0-dedication": "To the extent possible under law, the author(s) have dedicated all copyright and related and neighboring rights to this software to the public domain worldwide.",
    "cc0-terms": "The laws of most jurisdictions throughout the world automatically confer exclusive Copyright and Related Rights (defined below) upon the creator and subsequent owner(s) (each and all, an \"owner\") of an original work of authorship and/or a database (each, a \"Work\").",
    "zlib-grant": "Permission is granted to anyone to use this software for any purpose, including commercial applications, and to alter it and redistribute it freely, subject to the following restrictions:",
    "0bsd-grant": "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted.",
    "boost-notice": "Distributed under the Boost Software License, Version 1.0.",
    "boost-grant": "Permission is hereby granted, free of charge, to any person or organization obtaining a copy of the software and accompanying documentation covered by this license (the \"Software\") to use, reproduce, display, distribute, execute, and transmit the Software, and to prepare derivative works of the Software, and to permit third-parties to whom the Software is furnished to do so, all subject to the following:",
    "epl2-title": "Eclipse Public License - v 2.0",
    "epl-terms": "The accompanying program is provided under the terms of this Eclipse Public License (\"Agreement\").",
}

# Licences by the sentences that show them, in this order and without other known ones between.
RULES = {
    "MIT": [["mit-notice"], ["mit-short"], ["mit-grant", "mit-condition"]],
    "ISC": [["isc-grant"]],
    "Apache-2.0": [["apache-notice"], ["apache-grant"], ["apache-terms"]],
    "GPL-3.0-only": [["gpl3-notice"]],
    "GPL-3.0-or-later": [["gpl-grant", "gpl-copy"], ["gpl-grant"]],
    "CC-BY-4.0": [["cc-by-notice"]],
    "CC-BY-SA-4.0": [["cc-by-sa-notice"]],
    "CC-BY-NC-4.0": [["cc-by-nc-notice"]],
    "GPL-3.0": [["gpl3-terms"]],
    "GPL-2.0": [["gpl2-terms"]],
    "GPL-2.0-only": [["gpl2-only-grant"], ["gpl2-only-license"]],
    "GPL-2.0-or-later": [["gpl2-grant"]],
    "LGPL-2.0": [["lgpl2-terms"]],
    "LGPL-2.0-or-later": [["lgpl2-grant"]],
    "LGPL-2.1": [["lgpl21-terms"]],
    "LGPL-2.1-or-later": [["lgpl21-grant"]],
    "LGPL-3.0": [["lgpl3-terms"]],
    "LGPL-3.0-or-later": [["lgpl3-grant"]],
    "AGPL-3.0": [["agpl3-terms"]],
    "AGPL-3.0-or-later": [["agpl3-grant"]],
    "BSD-2-Clause": [["bsd-grant", "bsd-source", "bsd-binary", "bsd-disclaimer"]],
    "BSD-3-Clause": [["bsd-grant", "bsd-source", "bsd-binary", "bsd-name"]],
    "BSD-4-Clause": [["bsd-grant", "bsd-source", "bsd-binary", "bsd-advertising", "bsd-name"]],
    "MPL-2.0": [["mpl2-notice"], ["mpl2-terms"]],
    "Unlicense": [["unlicense-grant"]],
    "CC0-1.0": [["cc0-notice"], ["cc0-dedication"], ["cc0-terms"]],
    "Zlib": [["zlib-grant"]],
    "0BSD": [["0bsd-grant"]],
    "BSL-1.0": [["boost-notice"], ["boost-grant"]],
    "EPL-2.0": [["epl2-title", "epl-terms"]],
}

# The known sentence after one of these is an example in a licence's full text, not a notice.
EXAMPLES = ["gpl-example", "lgpl-example"]

# Names by which one-line notices call a licence.
_TITLES = {
    "BSD-2-Clause": ["BSD 2-Clause License", "2-Clause BSD License"],
    "BSD-3-Clause": ["BSD 3-Clause License", "3-Clause BSD License"],
    "ISC": ["ISC License"],
    "MPL-2.0": ["Mozilla Public License 2.0", "Mozilla Public License, Version 2.0"],
    "GPL-2.0-only": ["GNU General Public License, version 2"],
    "LGPL-2.1-only": ["GNU Lesser General Public License, version 2.1"],
    "LGPL-3.0-only": ["GNU Lesser General Public License, version 3"],
    "AGPL-3.0-only": ["GNU Affero General Public License, version 3"],
    "CC0-1.0": ["CC0 1.0"],
}
for _name, _titles in _TITLES.items():
    for _title in _titles:
        for _verb in ("Licensed", "Released", "This work is licensed"):
            _key = f"{_verb} under the {_title}".lower().replace(" ", "-")
            SENTENCES[_key] = f"{_verb} under {'' if _title.startswith('CC') else 'the '}{_title}."
            RULES.setdefault(_name, []).append([_key])

for _kind in ("", "-SA", "-NC", "-ND", "-NC-SA", "-NC-ND"):
    _long = "-".join({"": "Attribution", "SA": "ShareAlike", "NC": "NonCommercial", "ND": "NoDerivatives"}[x] for x in _kind.split("-"))
    _key = f"cc-by{_kind.lower()}"
    SENTENCES[f"{_key}-notice"] = f"Licensed under CC BY{_kind} 4.0."
    SENTENCES[f"{_key}-license"] = f"This work is licensed under a Creative Commons {_long} 4.0 International License."
    SENTENCES[f"{_key}-terms"] = (
        "By exercising the Licensed Rights (defined below), You accept and agree to be bound by the terms and conditions of "
        f"this Creative Commons {_long} 4.0 International Public License (\"Public License\").")
    RULES[f"CC-BY{_kind}-4.0"] = [[f"{_key}-{x}"] for x in ("notice", "license", "terms")]

for _name, _rules in RULES.items():
    SENTENCES[f"spdx-{_name.lower()}"] = f"SPDX-License-Identifier: {_name}"
    _rules.append([f"spdx-{_name.lower()}"])
