"""Licence notices and licence texts to look for, as (licence, text).

Words in <<>> name the licence or its version. The folder ``licenses`` has whole
texts, one file for each licence.
"""

from __future__ import annotations

from importlib.resources import files

TEMPLATES = [
    ("MIT", "Released under the <<MIT>> License."),
    ("MIT", "Licensed under the <<MIT>> License."),
    ("MIT", """Permission is hereby granted, free of charge, to any person obtaining a copy of this software and
associated documentation files (the "Software"), to deal in the Software without restriction, including without
limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software,
and to permit persons to whom the Software is furnished to do so, subject to the following conditions: The above
copyright notice and this permission notice shall be included in all copies or substantial portions of the Software."""),
    ("ISC", """Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is
hereby granted, provided that the above copyright notice and this permission notice appear in all copies."""),
    ("BSD-2-Clause", """Redistribution and use in source and binary forms, with or without modification, are permitted
provided that the following conditions are met: 1. Redistributions of source code must retain the above copyright
notice, this list of conditions and the following disclaimer. 2. Redistributions in binary form must reproduce the above
copyright notice, this list of conditions and the following disclaimer in the documentation and/or other materials
provided with the distribution."""),
    ("BSD-3-Clause", """Neither the name of the copyright holder nor the names of its contributors may be used to endorse
or promote products derived from this software without specific prior written permission."""),
    ("Apache-2.0", "Licensed under the <<Apache>> License, Version <<2.0>>."),
    ("Apache-2.0", """Unless required by applicable law or agreed to in writing, software distributed under the License
is distributed on an "AS IS" BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied."""),
    ("GPL-3.0", "This work is licensed under the <<GNU General Public License>>, version <<3>>."),
    ("GPL-2.0", "This work is licensed under the <<GNU General Public License>>, version <<2>>."),
    ("GPL-3.0", """This program is free software: you can redistribute it and/or modify it under the terms of the
<<GNU General Public License>> as published by the Free Software Foundation, either version <<3>> of the License, or (at your
option) any later version."""),
    ("MPL-2.0", "This Source Code Form is subject to the terms of the <<Mozilla>> Public License, v. <<2.0>>."),
    ("Unlicense", "This is free and unencumbered software released into the public domain."),
    ("CC-BY-4.0", "Licensed under <<CC BY 4.0>>."),
    ("CC-BY-SA-4.0", "Licensed under <<CC BY-SA 4.0>>."),
    ("CC-BY-NC-4.0", "Licensed under <<CC BY-NC 4.0>>."),
    ("CC-BY-NC-SA-4.0", "Licensed under <<CC BY-NC-SA 4.0>>."),
    ("CC-BY-4.0", "This work is licensed under a Creative Commons <<Attribution 4.0>> International License."),
    ("GPL-2.0", """This program is free software; you can redistribute it and/or modify it under the terms of the
<<GNU General Public License>> as published by the Free Software Foundation; either version <<2>> of the License, or
(at your option) any later version."""),
    ("LGPL-2.0", """This library is free software; you can redistribute it and/or modify it under the terms of the
<<GNU Library General Public License>> as published by the Free Software Foundation; either version <<2>> of the
License, or (at your option) any later version."""),
    ("LGPL-2.1", """This library is free software; you can redistribute it and/or modify it under the terms of the
<<GNU Lesser General Public License>> as published by the Free Software Foundation; either version <<2.1>> of the
License, or (at your option) any later version."""),
    ("LGPL-3.0", """This program is free software: you can redistribute it and/or modify it under the terms of the
<<GNU Lesser General Public License>> as published by the Free Software Foundation, either version <<3>> of the
License, or (at your option) any later version."""),
    ("AGPL-3.0", """This program is free software: you can redistribute it and/or modify it under the terms of the
<<GNU Affero General Public License>> as published by the Free Software Foundation, either version <<3>> of the
License, or (at your option) any later version."""),
    ("AGPL-3.0", """Notwithstanding any other provision of this License, if you modify the Program, your modified
version must prominently offer all users interacting with it remotely through a computer network (if your version
supports such interaction) an opportunity to receive the Corresponding Source of your version by providing access to
the Corresponding Source from a network server at no charge, through some standard or customary means of facilitating
copying of software."""),
    ("BSD-2-Clause", "Licensed under the <<BSD 2-Clause>> License."),
    ("BSD-3-Clause", "Licensed under the <<BSD 3-Clause>> License."),
    ("EPL-1.0", """This program and the accompanying materials are made available under the terms of the <<Eclipse
Public License v1.0>> which accompanies this distribution."""),
    ("EPL-2.0", """This program and the accompanying materials are made available under the terms of the <<Eclipse
Public License 2.0>> which is available at https://www.eclipse.org/legal/epl-2.0/"""),
    ("CC0-1.0", "Licensed under <<CC0 1.0>>."),
    ("CC0-1.0", """To the extent possible under law, the author has waived all copyright and related or neighboring
rights to this work."""),
    ("CC-BY-ND-4.0", "Licensed under <<CC BY-ND 4.0>>."),
    ("CC-BY-NC-ND-4.0", "Licensed under <<CC BY-NC-ND 4.0>>."),
    ("CC-BY-SA-4.0", """This work is licensed under a Creative Commons <<Attribution-ShareAlike 4.0>> International
License."""),
    ("CC-BY-NC-4.0", """This work is licensed under a Creative Commons <<Attribution-NonCommercial 4.0>> International
License."""),
    ("CC-BY-ND-4.0", """This work is licensed under a Creative Commons <<Attribution-NoDerivatives 4.0>> International
License."""),
    ("CC-BY-NC-SA-4.0", """This work is licensed under a Creative Commons <<Attribution-NonCommercial-ShareAlike 4.0>>
International License."""),
    ("CC-BY-NC-ND-4.0", """This work is licensed under a Creative Commons <<Attribution-NonCommercial-NoDerivatives
4.0>> International License."""),
    ("CC-BY-4.0", """By exercising the Licensed Rights (defined below), You accept and agree to be bound by the terms
and conditions of this Creative Commons <<Attribution 4.0>> International Public License."""),
    ("CC-BY-SA-4.0", """By exercising the Licensed Rights (defined below), You accept and agree to be bound by the
terms and conditions of this Creative Commons <<Attribution-ShareAlike 4.0>> International Public License."""),
    ("CC-BY-NC-4.0", """By exercising the Licensed Rights (defined below), You accept and agree to be bound by the
terms and conditions of this Creative Commons <<Attribution-NonCommercial 4.0>> International Public License."""),
    ("CC-BY-ND-4.0", """By exercising the Licensed Rights (defined below), You accept and agree to be bound by the
terms and conditions of this Creative Commons <<Attribution-NoDerivatives 4.0>> International Public License."""),
    ("CC-BY-NC-SA-4.0", """By exercising the Licensed Rights (defined below), You accept and agree to be bound by the
terms and conditions of this Creative Commons <<Attribution-NonCommercial-ShareAlike 4.0>> International Public
License."""),
    ("CC-BY-NC-ND-4.0", """By exercising the Licensed Rights (defined below), You accept and agree to be bound by the
terms and conditions of this Creative Commons <<Attribution-NonCommercial-NoDerivatives 4.0>> International Public
License."""),
]


def all_templates() -> list[tuple[str, str]]:
    """The notices above and the whole texts."""
    texts = sorted((files("rivulet.llm") / "licenses").iterdir(), key=lambda file: file.name)
    return TEMPLATES + [(file.name.removesuffix(".txt"), file.read_text("utf-8")) for file in texts]
