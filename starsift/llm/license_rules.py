"""Hand-written rules for detecting licence notices.

Patterns match whole words in normalised text: lowercased, with each run of ASCII punctuation and
whitespace collapsed to one space. For example, ``Apache-2.0`` becomes ``apache 2 0``. In a pattern,
`` ... `` matches up to six arbitrary words. A rule is only evaluated near its keyword, which must
appear in every match.

Each line has a label, a keyword and a pattern. Priority follows the table order in ``RULES``, then
the line order within each table. A match suppresses any lower-priority match that it contains.
"""

from starsift.llm.kernels.signatures import Rule

# Plain names of the most common licences. Every occurrence is reported, regardless of context.
_NAME_RULES = """
gpl             gnu             gnu general public license
apache          apache          apache license
cc-by           cc              cc by
mit             license         mit license
"""

# Negations and unrelated uses of the keywords. These have no label and only suppress other matches.
_SUPPRESSION_RULES = r"""
-   under       (not|never|no longer) (\w+ )?(licen[sc]ed|released|available|distributed) under( \S+){1,4}
-   domain      (is |are )?(not|never|no longer) (yet )?(in|part of) the public domain
-   domain      public domain (names?|registry|controllers?|suffix)
-   gpl         (essence|gaz|carburant|voiture|station|moteur) (au |ou |et )?gpl
-   agpl        (in)?compatible with (the )?(gnu )?agpl( v?\d)?
-   lgpl        (in)?compatible with (the )?(gnu )?lgpl( v?\d)?
-   gpl         (in)?compatible with (the )?(gnu )?gpl( v?\d)?
-   gpl         gpl (in)?compatible
-   epl         epl \d (\d )?(match|season|table|fixtures|goals)
"""

# SPDX identifiers and URLs that unambiguously identify a licence.
_IDENTIFIER_RULES = r"""
agpl            spdx            spdx license identifier agpl \d 0
lgpl            spdx            spdx license identifier lgpl \d \d
gpl             spdx            spdx license identifier gpl \d 0
gfdl            spdx            spdx license identifier gfdl 1 \d
apache          spdx            spdx license identifier apache \d \d
mit-0           spdx            spdx license identifier mit 0
mit             spdx            spdx license identifier mit
bsd-4-clause    spdx            spdx license identifier bsd 4 clause
bsd-3-clause    spdx            spdx license identifier bsd 3 clause
bsd-2-clause    spdx            spdx license identifier bsd 2 clause
0bsd            spdx            spdx license identifier 0bsd
isc             spdx            spdx license identifier isc
mpl             spdx            spdx license identifier mpl \d \d
epl             spdx            spdx license identifier epl \d 0
eupl            spdx            spdx license identifier eupl 1 \d
cddl            spdx            spdx license identifier cddl 1 \d
boost           spdx            spdx license identifier bsl 1 0
busl            spdx            spdx license identifier busl 1 1
zlib            spdx            spdx license identifier zlib
artistic        spdx            spdx license identifier artistic \d 0
unlicense       spdx            spdx license identifier unlicense
cc0             spdx            spdx license identifier cc0 1 0
ofl             spdx            spdx license identifier ofl 1 \d
python          spdx            spdx license identifier (python|psf) 2 0
postgresql      spdx            spdx license identifier postgresql
proprietary     spdx            spdx license identifier (licenseref \w*proprietary\w*|unlicensed)
cc-by-nc-nd     creativecommons creativecommons org licenses by (nc nd|nd nc)
cc-by-nc-sa     creativecommons creativecommons org licenses by nc sa
cc-by-nc        creativecommons creativecommons org licenses by nc
cc-by-nd        creativecommons creativecommons org licenses by nd
cc-by-sa        creativecommons creativecommons org licenses by sa
cc-by           creativecommons creativecommons org licenses by
cc0             creativecommons creativecommons org publicdomain zero
public-domain   creativecommons creativecommons org (publicdomain mark|licenses publicdomain)
agpl            gnu             gnu org licenses agpl
lgpl            gnu             gnu org (licenses (old licenses )?lgpl|copyleft lesser)
gfdl            gnu             gnu org (licenses (old licenses )?|copyleft )fdl
gpl             gnu             gnu org (licenses (old licenses )?|copyleft )gpl
apache          apache          apache org licenses( license \d \d)?
mit             opensource      opensource org licenses? mit
bsd-3-clause    opensource      opensource org licenses? bsd 3 clause
bsd-2-clause    opensource      opensource org licenses? bsd 2 clause
isc             opensource      opensource org licenses? isc
mpl             mozilla         mozilla org (\w\w \w\w )?mpl
epl             eclipse         eclipse org legal epl
boost           boost           boost org license 1 0
unlicense       unlicense       unlicense org
wtfpl           wtfpl           wtfpl net
ofl             ofl             sil org ofl
odbl            opendatacommons opendatacommons org licenses odbl
odc-by          opendatacommons opendatacommons org licenses by
pddl            opendatacommons opendatacommons org licenses pddl
ogl             nationalarchives nationalarchives gov uk doc open government licence
lppl            lppl            latex project org lppl
cecill          cecill          cecill info
free-art        artlibre        artlibre org
"""

# Phrases from licence texts and their standard file headers.
_LICENSE_TEXT_RULES = r"""
agpl            affero          redistribute it and or modify it under the terms of the gnu affero general public licen[sc]e
lgpl            redistribute    redistribute it and or modify it under the terms of the gnu (lesser|library) general public licen[sc]e
gpl             redistribute    redistribute it and or modify it under the terms of the gnu general public licen[sc]e
gpl             copyleft        is a free copyleft license for software and other kinds of works(?! specifically)
agpl            cooperation     ensure cooperation with the community in the case of network server software
gfdl            invariant       with (no|the) invariant sections ... front cover texts
apache          compliance      licensed under the apache licen[sc]e ... you may not use this file except in compliance
apache          asf             licensed to the apache software foundation asf under one or more contributor
apache          reproduction    terms and conditions for use reproduction and distribution
boost           hereby          permission is hereby granted free of charge to any person or organization obtaining
ofl             hereby          permission is hereby granted free of charge to any person obtaining a copy of the font software
unicode         hereby          permission is hereby granted free of charge to any person obtaining a copy of (the unicode )?data files
mit             hereby          permission is hereby granted free of charge to any person obtaining a copy
mit             substantial     permission notice ... shall be included in all copies or substantial portions
ncsa            restriction     to deal with the software without restriction
x11             consortium      the name of the x consortium shall not be used in advertising
bsd-4-clause    advertising     all advertising materials mentioning features or use of this software
bsd-3-clause    endorse         be used to endorse or promote products derived from this software
bsd             redistribution  redistribution and use in source and binary forms with or without modification
bsd             redistributions redistributions of source code must retain the (above )?copyright notice
isc             hereby          for any purpose with or without fee is hereby granted provided that
0bsd            hereby          for any purpose with or without fee is hereby granted the software is provided
hpnd            hereby          and its documentation for any purpose (and without fee )?is hereby granted
postgresql      hereby          for any purpose without fee and without a written agreement is hereby granted
zlib            misrepresented  the origin of this software must not be misrepresented
unlicense       unencumbered    this is free and unencumbered software released into the public domain
cc0             waived          waived all copyright and related or neighbou?ring rights
cc0             dedicated       dedicated all copyright and related and neighbou?ring rights ... public domain
public-domain   restrictions    identified as being free of known restrictions under copyright law
public-domain   disclaims       the author disclaims copyright to this (source code|work)
mpl             mozilla         (this source code form is|the contents of this file are) subject to (the terms of )?the mozilla public license
epl             accompanying    the accompanying materials are made available under the terms of the eclipse public license
cddl            contents        the contents of this file are subject to the terms of the common development and distribution license
eupl            eupl            approved by the european commission subsequent versions of the eupl
lppl            latex           distributed and or modified under the conditions of the latex project public license
artistic        perl            under the same terms as (the )?perl( 5)?( programming language system)? itself
json            evil            the software shall be used for good not evil
beerware        beer            this stuff is worth it you can buy (me|us) a beer in return
fsf-permissive  royalty         are permitted in any medium without royalty provided the copyright notice
fsf-permissive  unlimited       gives unlimited permission to copy (and or )?distribute
openssl         openssl         includes software developed by the openssl project
php             php             this source file is subject to version \d \d+ of the php license
busl            grant           additional use grant ... (production|none)
commons-clause  sell            the license does not grant to you the right to sell the software
elastic         hosted          may not provide the software to third parties as a hosted or managed service
proprietary     reproduced      no part of this (book|publication|work|document|website|material) may be reproduced
proprietary     prohibited      unauthori[sz]ed (copying|reproduction|distribution|duplication) ... (is|are) (strictly )?prohibited
proprietary     rewritten       may not be published broadcast rewritten or redistributed
"""

# Full licence titles in English, German, French and Spanish. More specific titles come first.
_TITLE_RULES = r"""
cc-by-nc-nd     attribution     (creative commons )?attribution non ?commercial no ?deriv\w*
cc-by-nc-sa     attribution     (creative commons )?attribution non ?commercial share ?alike
cc-by-nc        attribution     (creative commons )?attribution non ?commercial
cc-by-nd        attribution     (creative commons )?attribution no ?deriv\w*
cc-by-sa        attribution     (creative commons )?attribution share ?alike
cc-by-nc-nd     attribution     (creative commons )?attribution pas d.utilisation commerciale pas de modification
cc-by-nc-sa     attribution     (creative commons )?attribution pas d.utilisation commerciale partage dans les mêmes conditions
cc-by-nc        attribution     (creative commons )?attribution pas d.utilisation commerciale
cc-by-nd        attribution     (creative commons )?attribution pas de modification
cc-by-sa        attribution     (creative commons )?attribution partage (dans les mêmes conditions|à l.identique)
cc-by-nc-nd     namensnennung   (creative commons )?namensnennung nicht ?kommerziell keine ?bearbeitung(en)?
cc-by-nc-sa     namensnennung   (creative commons )?namensnennung nicht ?kommerziell weitergabe unter gleichen bedingungen
cc-by-nc        namensnennung   (creative commons )?namensnennung (nicht ?kommerziell|keine kommerzielle nutzung)
cc-by-nd        namensnennung   (creative commons )?namensnennung keine ?bearbeitung(en)?
cc-by-sa        namensnennung   (creative commons )?namensnennung weitergabe unter gleichen bedingungen
cc-by-nc-nd     nocomercial     (creative commons )?(atribución|reconocimiento) nocomercial sin(obra)?derivadas?
cc-by-nc-sa     nocomercial     (creative commons )?(atribución|reconocimiento) nocomercial compartirigual
cc-by-nc        nocomercial     (creative commons )?(atribución|reconocimiento) nocomercial
cc-by-nd        sinderivadas    (creative commons )?(atribución|reconocimiento) sinderivadas
cc-by-sa        compartirigual  (creative commons )?(atribución|reconocimiento) compartirigual
cc-by           commons         creative commons (attribution|namensnennung|atribución|reconocimiento|paternité)
cc-by           attribution     attribution \d \d (international|unported|generic)
cc0             commons         creative commons (zero|cc0)( public domain)?
cc0             cc0             cc0 (1 0 )?(universal )?public domain( dedication)?
pddl            dedication      public domain dedication and licen[sc]e
public-domain   domain          (released?|placed?|dedicated?|put|is|are) (\w+ ){0,3}(in|into|to) the public domain
public-domain   domain          public domain mark
public-domain   domaine         (dans le|au|du) domaine public
public-domain   dominio         (de|del|al|en el) dominio público
us-government   government      (is a )?work of the (united states|u s) (federal )?government
agpl            affero          (gnu )?affero (general public licen[sc]e|gpl( ?v?\d)?)
lgpl            general         (gnu )?(lesser|library) (gnu )?general public licen[sc]e
lgpl            lesser          (gnu )?lesser (gpl|public licen[sc]e)( v?\d)?
lgpl            limitée         licence publique générale (gnu )?limitée( gnu)?
gpl             gnu             gnu (general )?public licen[sc]e
gpl             gnu             licence publique générale gnu
gpl             gnu             licencia pública general (de )?gnu
gpl             gnu             allgemeinen? öffentlichen? gnu lizenz
gfdl            documentation   (gnu )?free documentation licen[sc]e
gfdl            gnu             gnu lizenz für freie dokumentation
gfdl            gnu             licence de documentation libre gnu
gfdl            gnu             licencia de documentación libre de gnu
apache          apache          apache (software |public |v?2 (0 )?)?(licen[sc]e|lizenz)
apache          apache          (licence|licencia) apache
mit             licence         mit licence|licence mit
mit             licencia        licencia mit
mit             lizenz          (der|die) mit lizenz
mit             expat           (mit )?expat licen[sc]e
mit-0           attribution     mit no attribution
x11             x11             (mit )?x11 licen[sc]e
bsd-4-clause    bsd             (4 clause|four clause|original) bsd licen[sc]e
bsd-3-clause    bsd             (3 clause|three clause|new|modified|revised) bsd licen[sc]e
bsd-2-clause    bsd             (2 clause|two clause|simplified) bsd licen[sc]e
0bsd            bsd             zero clause bsd( licen[sc]e)?|bsd zero clause
bsd             bsd             bsd (style |like )?(licen[sc]ed?|lizenz)|(licence|licencia) bsd
isc             isc             isc (licen[sc]ed?|lizenz)
mpl             mozilla         mozilla public licen[sc]e
epl             eclipse         eclipse public licen[sc]e
bsd-3-clause    eclipse         eclipse distribution licen[sc]e
cpl             license         common public license
cddl            distribution    common development and distribution licen[sc]e
eupl            union           european union public licen[sc]e
eupl            européenne      licence publique de l.union européenne
cecill          cecill          licence cecill|cecill ([bc] )?(free software )?licen[sc]e
artistic        artistic        (clarified |perl )artistic licen[sc]e|artistic licen[sc]e (version |v)?\d
boost           boost           boost software licen[sc]e
zlib            zlib            zlib (libpng )?licen[sc]e
python          python          python software foundation licen[sc]e
php             php             php licen[sc]e
ruby            ruby            ruby (s )?licen[sc]e
postgresql      postgresql      postgresql licen[sc]e
openssl         openssl         openssl licen[sc]e
ncsa            ncsa            (university of illinois )?ncsa open source licen[sc]e
afl             academic        academic free licen[sc]e
osl             license         open software license
ecl             educational     educational community licen[sc]e
ms-pl           microsoft       microsoft (public|permissive) licen[sc]e
ms-rl           reciprocal      microsoft reciprocal licen[sc]e
apsl            apple           apple public source licen[sc]e
upl             permissive      universal permissive licen[sc]e
zpl             zope            zope public licen[sc]e
w3c             w3c             w3c (software|document) (and document )?(notice and )?licen[sc]e
blue-oak        oak             blue oak model licen[sc]e
mulan           mulan           mulan (permissive software licen[sc]e|psl)
lppl            latex           latex project public licen[sc]e
ofl             font            (sil )?open font licen[sc]e
odbl            database        open database licen[sc]e
odc-by          commons         open data commons attribution licen[sc]e
cdla            agreement       community data licen[sc]e agreement
ogl             government      open government licen[sc]e
etalab          ouverte         licence ouverte
dl-de           datenlizenz     datenlizenz deutschland
free-art        art             free art licen[sc]e|licence art libre
opl             publication     open publication licen[sc]e
ogl-games       game            open game licen[sc]e
openrail        rail            (creativeml |bigscience )?open rail( m)? licen[sc]e
sspl            server          server side public licen[sc]e
busl            business        business source licen[sc]e
elastic         elastic         elastic licen[sc]e
polyform        polyform        polyform (noncommercial|shield|strict|perimeter|small business|free trial)
commons-clause  clause          commons clause
hippocratic     hippocratic     hippocratic licen[sc]e
proprietary     agreement       end user licen[sc]e agreement
proprietary     proprietary     proprietary and confidential|confidential and proprietary
rights-reserved reserved        all rights reserved
rights-reserved vorbehalten     alle rechte vorbehalten
rights-reserved droits          tous droits r[eéÉ]serv[eéÉ]s
rights-reserved reservados      todos los derechos reservados|reservados todos los derechos
rights-reserved riservati       tutti i diritti (sono )?riservati
rights-reserved direitos        todos os direitos reservados
rights-reserved voorbehouden    alle rechten voorbehouden
"""

# Abbreviations with a version or a qualifier.
_ABBREVIATION_RULES = r"""
cc-by-nc-nd     nc              (cc )?by nc nd|(cc )?by nd nc
cc-by-nc-sa     nc              (cc )?by nc sa
cc-by-nc        cc              cc by nc
cc-by-nd        cc              cc by nd
cc-by-sa        cc              cc by sa
cc0             cc0             cc0 (1 0|licen[sc]ed?)|under cc0
agpl            agplv3          agplv3
agpl            agpl            (gnu )?agpl (v|version )?[13]|gnu agpl
lgpl            lgplv3          lgplv3
lgpl            lgplv2          lgplv2
lgpl            lgpl            (gnu )?lgpl (v|version )?[23]|gnu lgpl
gpl             gplv3           gplv3
gpl             gplv2           gplv2
gpl             gpl             (gnu )?gpl (v|version )?[123]|gnu gpl
apache          apache          (under (the )?|licen[sc]e )apache v?2|apache (2 (0 )?)?licen[sc]ed
mit             licensed        mit licensed
mit             under           (licen[sc]ed|released|distributed|available|published) under (the )?mit
mit             license         license mit
bsd-4-clause    bsd             bsd 4 clause
bsd-3-clause    bsd             bsd 3 clause
bsd-2-clause    bsd             bsd 2 clause
mpl             mpl             mpl v?(1 [01]|2 0)
epl             epl             epl v?[12] 0
eupl            eupl            eupl v?1 [012]
ofl             ofl             sil ofl|ofl 1 [01]
unlicense       unlicense       the unlicense
"""

# Low-confidence terms that suggest a licence but are not conclusive.
_HINT_RULES = r"""
agpl            agpl            agpl
lgpl            lgpl            lgpl
gpl             gpl             gpl
gfdl            gfdl            gfdl
cddl            cddl            cddl
odbl            odbl            odbl
sspl            sspl            sspl
wtfpl           wtfpl           wtfpl
beerware        beerware        beerware
openrail        openrail        openrail
proprietary     eula            (this|the) eula
creative-commons commons        creative commons
creative-commons reserved       some rights reserved
public-domain   domain          public domain
public-domain   gemeinfrei      gemeinfrei
copyright       copyright       copyright (c |© ?)?(19|20)\d\d
copyright       ©               © (19|20)\d\d
copyright       urheberrechtlich urheberrechtlich geschützt
"""


def _rules(table: str, confidence: float, always: bool = False) -> list[Rule]:
    lines = (line.split(maxsplit=2) for line in table.strip().splitlines())
    return [
        Rule(None if label == "-" else label, keyword, pattern, confidence, always)
        for label, keyword, pattern in lines
    ]


RULES = (
    *_rules(_SUPPRESSION_RULES, 0.0),
    *_rules(_IDENTIFIER_RULES, 0.99),
    *_rules(_LICENSE_TEXT_RULES, 0.95),
    *_rules(_NAME_RULES, 0.85, always=True),
    *_rules(_TITLE_RULES, 0.85),
    *_rules(_ABBREVIATION_RULES, 0.75),
    *_rules(_HINT_RULES, 0.4),
)
