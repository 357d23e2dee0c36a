"""Given names and titles: evidence of people in texts, and given names for surrogates."""

from __future__ import annotations

#: By gender and script.
GIVEN_NAMES = {
    ("female", "latin"): """
        Maria Anna Laura Sophie Elena Julia Claire Martha Emily Carmen Ingrid Nadine Mary Patricia Jennifer Linda Elizabeth
        Barbara Susan Jessica Sarah Karen Lisa Nancy Betty Margaret Sandra Ashley Kimberly Donna Michelle Carol Amanda
        Melissa Deborah Stephanie Rebecca Sharon Cynthia Kathleen Amy Angela Shirley Brenda Emma Pamela Nicole Helen
        Samantha Katherine Christine Debra Rachel Carolyn Janet Catherine Heather Diane Olivia Julie Joyce Virginia Victoria
        Kelly Lauren Christina Joan Evelyn Judith Megan Andrea Cheryl Hannah Jacqueline Gloria Teresa Ann Anne Sara Madison
        Janice Jean Alice Kathryn Abigail Sophia Judy Isabella Marie Denise Amber Danielle Marilyn Beverly Charlotte Natalie
        Theresa Diana Brittany Doris Kayla Alexis Lori Jane Lucy Chloe Zoe Fiona Ellen Eva Eleanor Edith Florence Harriet
        Nathalie Isabelle Sylvie Catherine Françoise Monique Valérie Sandrine Véronique Céline Brigitte Aurélie Émilie Camille
        Léa Manon Chloé Inès Amélie Mathilde Juliette Élodie Hélène Cécile Geneviève Jeanne Margaux Marguerite Odile Pauline
        Ursula Monika Petra Sabine Renate Helga Karin Birgit Gisela Susanne Claudia Katharina Anja Heike Silke Ute Kerstin
        Angelika Gabriele Stefanie Nicole Anke Greta Frieda Lena Leonie Mia Johanna Lieselotte Hildegard Waltraud Jana Antje
        Ana Lucía Isabel Pilar Dolores Josefa Rosario Cristina Marta Paula Raquel Silvia Beatriz Rocío Mercedes Concepción
        Encarnación Inés Sofía Alba Nuria Montserrat Verónica Mónica Esperanza Ximena Gabriela Daniela Valentina Camila Lucia
        Giulia Francesca Chiara Federica Alessandra Paola Katarzyna Agnieszka Magdalena Zofia Fatima Aisha Priya Yuki Mei
    """.split(),
    ("male", "latin"): """
        Peter Thomas Daniel Martin Paul Carlos Henri Stefan George Oliver Marco Felix James John Robert Michael William David
        Richard Joseph Charles Christopher Matthew Anthony Mark Donald Steven Andrew Kenneth Joshua Kevin Brian Timothy
        Ronald Edward Jason Jeffrey Ryan Jacob Gary Nicholas Eric Jonathan Stephen Larry Justin Scott Brandon Benjamin Samuel
        Gregory Alexander Patrick Jack Dennis Jerry Tyler Aaron Jose Adam Nathan Henry Zachary Douglas Kyle Noah Ethan Jeremy
        Walter Christian Keith Roger Terry Austin Sean Gerald Carl Harold Dylan Arthur Lawrence Jordan Jesse Bryan Bruce
        Gabriel Joe Logan Alan Juan Albert Willie Elijah Randy Vincent Russell Philip Harry Simon Graham Nigel Ian Neil Stuart
        Liam Luke Leo Oscar Edgar Frank Fred Frederick Tom Tim Jim Bob Bill Mike Steve Dave Dan Ben Sam Matt Tony Greg
        Jean Pierre Michel Philippe Alain Nicolas Christophe Bernard Laurent Frédéric Jacques Olivier François Julien
        Stéphane Éric Gérard Guillaume Sébastien Thierry Pascal Antoine Maxime Hugo Lucas Louis Jules Étienne Gilles Yves
        René Marcel Raymond Didier Benoît Mathieu Rémi Luc Théo Émile Gaston Claude Xavier
        Hans Klaus Jürgen Wolfgang Dieter Manfred Uwe Günter Günther Horst Bernd Helmut Werner Heinz Gerhard Andreas Markus
        Matthias Jan Sven Jens Torsten Thorsten Ralf Rainer Karl Kurt Ernst Friedrich Wilhelm Heinrich Otto Hermann Ludwig
        Johannes Tobias Florian Sebastian Lukas Jonas Maximilian Moritz Fritz Dirk Holger Volker Joachim Detlef Axel Björn
        Antonio José Manuel Francisco Javier Jesús Miguel Ángel Rafael Pedro Alejandro Fernando Pablo Jorge Luis Sergio
        Alberto Álvaro Diego Adrián Raúl Enrique Ramón Vicente Andrés Joaquín Santiago Eduardo Iván Rubén Ignacio Ricardo
        Roberto Jaime Salvador Emilio Julio Mateo Gonzalo Rodrigo Esteban Tomás Nicolás Martín Guillermo Óscar Hernán
        Giovanni Giuseppe Francesco Luca Matteo Andrea Piotr Krzysztof Tomasz Jakub Erik Lars Anders Johan Mohammed Ahmed Ali
        Omar Hassan Ravi Arjun Hiroshi Kenji Wei
    """.split(),
    ("female", "cyrillic"): """
        Анна Мария Ольга Елена Ирина Наталья Татьяна Светлана Екатерина Людмила Галина Юлия Анастасия Дарья Марина Виктория
        Валентина Надежда Любовь Вера Оксана Ксения Полина Александра Евгения Лариса Тамара Нина Софья Алина
    """.split(),
    ("male", "cyrillic"): """
        Иван Пётр Сергей Андрей Алексей Николай Дмитрий Михаил Александр Владимир Евгений Юрий Виктор Олег Павел Игорь
        Максим Антон Роман Артём Денис Борис Константин Василий Григорий Анатолий Фёдор Кирилл Никита Илья
    """.split(),
    ("female", "greek"): """
        Μαρία Ελένη Άννα Σοφία Κατερίνα Ειρήνη Δήμητρα Αγγελική Βασιλική Γεωργία Αικατερίνη Ευαγγελία Παναγιώτα Χριστίνα
        Ιωάννα Αναστασία Δέσποινα Φωτεινή Ζωή Αθανασία
    """.split(),
    ("male", "greek"): """
        Γιώργος Νίκος Δημήτρης Κώστας Παύλος Ανδρέας Πέτρος Στέφανος Γιάννης Γεώργιος Ιωάννης Κωνσταντίνος Δημήτριος Νικόλαος
        Παναγιώτης Βασίλης Χρήστος Αθανάσιος Μιχάλης Θανάσης Σπύρος Αλέξανδρος Μανώλης
    """.split(),
}

#: Titles that announce a name. Those of one letter need a dot, and those in lower case count as they stand.
TITLES = """
    Mr Mrs Ms Miss Mx Dr Doctor Prof Professor Sir Madam Lord Lady Dame Rev Reverend Judge Justice Senator
    Governor President Minister Ambassador Captain Capt Colonel Col Lieutenant Lt Sergeant Sgt Officer
    Inspector Detective Herr Herrn Frau Fräulein Hr Fr Doktor Professorin Monsieur Madame Mademoiselle Mme Mlle M Maître
    Docteur Professeur Señor Señora Señorita Sr Sra Srta Don Doña Doctora Profesor Profesora Signor Signora Dott
    monsieur madame mademoiselle maître docteur professeur señor señora señorita don doña doctor doctora profesor profesora
    Господин Госпожа Доктор Профессор господин госпожа Κύριος Κυρία Κύριε κύριος κυρία Δρ
""".split()
